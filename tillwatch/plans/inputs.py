"""Input tables for a run and the derived views shared by reports and jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import features, merchants, sales
from tillwatch.periods import month_range
from tillwatch.session import checkpoint, repartition_if_small
from tillwatch.sources.profile_export import read_lines
from tillwatch.sources.tables import ParquetTableSource, TableSource

Source = str | os.PathLike | TableSource


class Inputs:
    """Lazily loads each table from a source and reuses the DataFrame on later calls."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        is_path = isinstance(source, (str, os.PathLike))
        self._tables = ParquetTableSource(os.fspath(source)) if is_path else source
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return an input table with its declared schema."""
        if name not in self._opened:
            self._opened[name] = self._tables.read(self.spark, name)
        return self._opened[name]

    def all_sales(self) -> DataFrame:
        """Return the union of online and cash sales with a common schema."""
        return sales.union_channels(
            self.table("online_daily"), self.table("cash_daily")
        )

    def valid_sales(self) -> DataFrame:
        """Return sales from both channels after applying the exclusion rules."""
        return sales.filter_valid_sales(self.all_sales())

    def sales_in(self, first_month: str, last_month: str | None = None) -> DataFrame:
        """Return valid sales for one month or an inclusive month range, with ``xmit_month``."""
        months = month_range(first_month, last_month or first_month)
        return sales.filter_months(self.valid_sales(), months)

    def dated_sales(
        self, first_month: str | None = None, last_month: str | None = None
    ) -> DataFrame:
        """Return valid sales that have a non-null merchant and a valid date, with ``sale_date``.

        Optionally filter to a month range, or to all months up to and including ``last_month``.
        """
        sales_df = (
            self.sales_in(first_month, last_month)
            if first_month
            else self.valid_sales()
        )
        if last_month and not first_month:
            sales_df = sales.filter_through_month(sales_df, last_month)
        return sales.filter_valid_dates(sales.drop_null_merchants(sales_df))

    def business_codes(self) -> DataFrame:
        """Return the business category codes with their names before recoding."""
        return merchants.business_codes(self.table("category_codes"))

    def categorised_entries(self) -> DataFrame:
        """Return all register entries with their recoded category."""
        return merchants.with_category(*self._register_and_codes())

    def with_current_category(self, entries_df: DataFrame) -> DataFrame:
        """Join register entries to the latest name for their category code, without fan-out."""
        latest_names_df = merchants.get_latest_code_names(self.business_codes())
        return merchants.with_category(
            entries_df, latest_names_df, self.table("category_recodes")
        )

    def directory(self) -> DataFrame:
        """Return all register entries with their recoded category and district."""
        return merchants.directory(*self._register_and_codes(), self.table("districts"))

    def current_merchants(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Return one row per merchant with the category and district from its latest entry.

        ``entries_df`` defaults to the merchant register.
        """
        register_df, *lookup_dfs = self._register_and_codes()
        entries_df = register_df if entries_df is None else entries_df
        return merchants.current_merchants(
            entries_df, *lookup_dfs, self.table("districts")
        )

    def export_lines(self, csv_path: str | None = None) -> DataFrame:
        """Read raw profile export lines from ``csv_path`` if given, else from the export table."""
        if csv_path:
            return read_lines(self.spark, csv_path)
        return repartition_if_small(self.table("profile_export"))

    def training_features(self) -> DataFrame:
        """Return ``reg_no``, ``label`` and the features for labelled profiles."""
        return features.training_features(
            self.table("profile_train"), self.categorised_entries()
        )

    def scoring_features(self) -> DataFrame:
        """Return ``reg_no`` and the features for scoring profiles, whatever the merchant status."""
        return features.build_churn_features(
            self.table("profile_score"), self.categorised_entries()
        )

    def active_features(self, profiles_df: DataFrame) -> DataFrame:
        """Return features for active merchants only, leaving missing raw measures null."""
        active_df = self.categorised_entries().where(merchants.is_active())
        return features.build_churn_features(
            profiles_df, active_df, fill_measures=False
        )

    def numeric_features(self) -> DataFrame:
        """Return ``label`` and numeric training features, rebalanced and checkpointed for reuse."""
        features_df = self.training_features().select(
            "label", *features.NUMERIC_FEATURES
        )
        return checkpoint(features_df.hint("rebalance"))

    def _register_and_codes(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self.table("merchants"),
            self.business_codes(),
            self.table("category_recodes"),
        )
