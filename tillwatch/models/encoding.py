"""Encoding of named feature columns as numeric model inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, col, lit

from tillwatch.functions.numbers import or_zero
from tillwatch.operators.features import CATEGORY


@dataclass(frozen=True)
class FeatureEncoder:
    """Feature order and category list. A model must be used with the encoder it was fitted with."""

    features: tuple[str, ...]
    categories: tuple[str, ...]

    def values(self) -> Column:
        """Select the features by name into an array of doubles, replacing nulls with 0.

        The category is encoded as its index in ``categories``, or -1 if it is unknown.
        """
        category_names = lit(list(self.categories)).cast("array<string>")
        category_index = array_position(category_names, col(CATEGORY)) - 1
        feature_cols = (
            or_zero(category_index if name == CATEGORY else name)
            for name in self.features
        )
        return array(*feature_cols).cast("array<double>")
