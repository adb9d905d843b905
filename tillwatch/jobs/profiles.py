"""Jobs that ingest and validate profile data and quarantine invalid records."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, count_if, lit

from tillwatch.operators import merchants, quality
from tillwatch.operators.skew import fan_out_join
from tillwatch.plans.inputs import Inputs, Source
from tillwatch.session import checkpoint, new_run_folder, run_concurrently
from tillwatch.sources import profile_export
from tillwatch.sources.csv_files import read_csv_table
from tillwatch.sources.stored_table import publish


def profile_export_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load CSV profile exports into the typed table ``exported_profiles``.

    Rejected lines, excluding headers, are written to ``quarantined_lines`` with a rejection reason.
    Lines are read from ``files`` if given, otherwise from the source's ``profile_export`` table.
    """
    records_df = checkpoint(
        profile_export.validate_records(Inputs(spark, source).export_lines(files))
    )
    output_dir = output_dir or new_run_folder(spark, "profile_export")
    publish(
        profile_export.select_rejected_lines(records_df),
        f"{output_dir}/quarantined_lines",
    )
    return publish(
        profile_export.select_accepted_profiles(records_df),
        f"{output_dir}/exported_profiles",
    )


def csv_extract_intake(
    spark: SparkSession, profiles: str, register: str, codes: str
) -> DataFrame:
    """Join CSV extracts of the labelled profiles, the merchant register and the category codes.

    Each path is a file or folder of any name, with LF or CRLF line endings. A profile produces one
    row per matching register entry and code row, or a single row with nulls if there is no match.
    Categories are not recoded, and unused columns are dropped.
    """
    entry_columns = ["reg_no", "change_id", "shop_nm", "dbr_new_svr_code"]
    entries_df = read_csv_table(spark, register, "merchants", entry_columns)
    codes_df = read_csv_table(
        spark, codes, "category_codes", ["map_cd", "map_gubun", "cd_lv2_nm"]
    )
    categorised_df = merchants.with_listed_category(
        entries_df, merchants.business_codes(codes_df)
    )
    labelled_df = read_csv_table(spark, profiles, "profile_train")
    return fan_out_join(
        labelled_df, categorised_df.drop("dbr_new_svr_code"), ["reg_no"]
    )


def profile_validation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate both profile datasets and return ``checked`` and ``failed`` row counts per rule.

    Invalid rows are written to ``quarantined_profile_train`` and ``quarantined_profile_score`` with
    the rules they violate. A missing column or a column type mismatch fails the job.
    """
    inputs = Inputs(spark, source)
    output_dir = output_dir or new_run_folder(spark, "profile_validation")
    register_df = inputs.table("merchants")
    validation_tasks = [
        partial(
            _validate_profiles,
            dataset,
            inputs.table(f"profile_{dataset}"),
            register_df,
            output_dir,
        )
        for dataset in ("train", "score")
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, validation_tasks))


def _validate_profiles(
    dataset: str, profiles: DataFrame, register: DataFrame, output_dir: str
) -> DataFrame:
    rules = quality.build_profile_rules(has_label="churn_yn" in profiles.columns)
    invalid_df = publish(
        quality.find_invalid_profiles(profiles, register, rules),
        f"{output_dir}/quarantined_profile_{dataset}",
    )
    failure_counts_df = invalid_df.agg(
        *(count_if(array_contains("rules", rule)).alias(rule) for rule in rules)
    )
    checked_count = lit(profiles.count()).cast("bigint")
    return failure_counts_df.unpivot([], list(rules), "rule", "failed").select(
        lit(dataset).alias("dataset"), "rule", checked_count.alias("checked"), "failed"
    )
