"""MLlib random forest without the overhead of per-tree Python wrappers.

PySpark 4.1 creates a Python object for every tree whenever a forest is fitted or loaded. This takes
about 10,000 JVM calls and slows down concurrent fits. This project does not use those objects.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class LeanForestModel(RandomForestClassificationModel):
    """A fitted forest that does not populate ``trees``. Saved in the standard MLlib format."""

    trees = None

    def java_trees(self) -> list:
        """Return the underlying JVM tree objects."""
        return list(self._java_obj.trees())

    @classmethod
    def load(cls, path: str) -> LeanForestModel:
        """Load a saved forest from ``path``."""
        model = cls(RandomForestClassificationModel.read()._jread.load(path))
        model._transfer_params_from_java()
        return model


class LeanForestClassifier(RandomForestClassifier):
    """A ``RandomForestClassifier`` that fits identically but returns a :class:`LeanForestModel`."""

    def _create_model(self, java_model) -> LeanForestModel:
        return LeanForestModel(java_model)
