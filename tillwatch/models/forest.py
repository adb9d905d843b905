"""Random forest churn model: hyperparameters, training, scoring and persistence."""

from __future__ import annotations

import gc
import logging
import math
import random
import uuid
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.encoding import FeatureEncoder
from tillwatch.models.forest_growth import grow_forest
from tillwatch.models.lean_forest import LeanForestClassifier
from tillwatch.models.stored_forest import StoredForest
from tillwatch.models.training_set import TrainingSet
from tillwatch.session import driver_memory
from tillwatch.sources.files import CommitLog
from tillwatch.sources.schemas import require_columns

MLLIB_MAX_DEPTH = 30

# Maximum row count for fitting with MLlib. Larger sets use the same algorithm via ``grow_forest``.
MLLIB_ROWS = 20_000

# MLlib keeps all trees of a fit on the driver. This allows 100 trees of depth 14 on any input.
NODES_PER_FIT = 3_300_000

# Without a depth limit, tree size scales with the row count. Random labels are the worst case.
_ROWS_PER_NODE = 3

# Estimated memory per node during training, including its own and its two children's statistics.
_BYTES_PER_NODE = 500

# Candidate features per node, out of n. MLlib's strategies of the same names would round up.
_FEATURES_PER_NODE = {
    "auto": math.isqrt,
    "sqrt": math.isqrt,
    "log2": lambda n: n.bit_length() - 1,
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults match the production model.

    ``max_depth`` cannot exceed ``MLLIB_MAX_DEPTH``, which is used to mean unlimited depth.
    """

    trees: int = 100
    max_depth: int = 14
    max_features: str = "sqrt"
    seed: int = 1

    def __post_init__(self) -> None:
        if self.max_features not in _FEATURES_PER_NODE:
            raise ValueError(
                f"max_features must be one of {', '.join(_FEATURES_PER_NODE)}"
            )

    def features_per_node(self, num_features: int) -> int:
        """Return the number of candidate features to evaluate at each node."""
        return max(1, _FEATURES_PER_NODE[self.max_features](num_features))

    def nodes_per_tree(self, num_rows: int) -> int:
        """Estimate the maximum node count of a tree trained on ``num_rows`` rows."""
        return min(2 ** (self.max_depth + 1), 1 + num_rows // _ROWS_PER_NODE)

    def parts(self, num_rows: int) -> list[ForestSettings]:
        """Split the forest into sub-forests small enough for MLlib, each with its own seed."""
        max_trees_per_part = max(1, NODES_PER_FIT // self.nodes_per_tree(num_rows))
        num_parts = max(1, math.ceil(self.trees / max_trees_per_part))
        # MLlib adds the partition index to the seed, so adjacent seeds would share random streams.
        seeds = [
            self.seed,
            *random.Random(self.seed).sample(range(1 << 62), num_parts - 1),
        ]
        return [
            replace(self, trees=len(range(index, self.trees, num_parts)), seed=seed)
            for index, seed in enumerate(seeds)
        ]

    def fit(self, training: TrainingSet) -> ChurnModel:
        """Fit a forest on the training set. Every tree samples from all rows, even in sub-forests."""
        _log.info("fitting %s", self)
        if not 0 <= self.max_depth <= MLLIB_MAX_DEPTH or self.trees < 1:
            raise ValueError(
                f"a forest needs a tree, and a max_depth from 0 to {MLLIB_MAX_DEPTH}"
            )
        if training.size > MLLIB_ROWS:
            features_per_node = self.features_per_node(len(training.encoder.features))
            forest = grow_forest(
                training, self.trees, self.max_depth, features_per_node, self.seed
            )
            return ChurnModel(training.encoder, forest)
        sub_forests = [part._grow(training) for part in self.parts(training.size)]
        return ChurnModel(training.encoder, StoredForest.joined(sub_forests))

    def _grow(self, training: TrainingSet) -> StoredForest:
        estimator = LeanForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(
                self.features_per_node(len(training.encoder.features))
            ),
            seed=self.seed,
            # Avoid sending the partially built trees to every task at every level.
            cacheNodeIds=True,
        )
        spark = training.rows.sparkSession
        num_nodes = self.trees * self.nodes_per_tree(training.size)
        with driver_memory(spark, num_nodes * _BYTES_PER_NODE):
            forest = StoredForest.of(spark, estimator.fit(training.examples()))
            # The JVM cannot free the trees until their Python references are garbage collected.
            gc.collect()
        return forest


PRODUCTION_FOREST = ForestSettings()
UNTUNED_FOREST = ForestSettings(max_depth=MLLIB_MAX_DEPTH)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted forest and the feature encoder it was trained with."""

    encoder: FeatureEncoder
    forest: StoredForest

    def score(self, features_df: DataFrame, column: str = "result") -> DataFrame:
        """Add a churn probability column to a batch or streaming DataFrame of features."""
        require_columns(
            features_df.columns, self.encoder.features, "the input to be scored"
        )
        if not features_df.isStreaming:
            # Scoring costs far more than a shuffle, and an upstream join may have caused skew.
            features_df = features_df.hint("rebalance")
        return self.forest.with_probability(features_df, self.encoder.values(), column)

    def ranked_importances(self) -> list[tuple[str, float]]:
        """Return each feature's normalized Gini importance, highest first, breaking ties by name."""
        importances = zip(self.encoder.features, self.forest.importances)
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def save(self, spark: SparkSession, path: str, run_date: str | None = None) -> None:
        """Save a new model version at ``path``. The previous one stays current until the commit.

        ``run_date`` identifies the retraining run that promoted the model, if any.
        """
        commit_log = CommitLog(spark, path)
        version, _ = commit_log.latest()
        forest_dir = f"forest-{version + 1:06d}-{uuid.uuid4().hex}"
        self.forest.save(f"{path}/{forest_dir}")
        encoding = {
            "features": self.encoder.features,
            "categories": self.encoder.categories,
        }
        commit_log.add(
            version, {"forest": forest_dir, "run_date": run_date, **encoding}
        )
        _log.info("saved version %d of the model at %s", version + 1, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load the latest committed model version from ``path``."""
        version, record = CommitLog(spark, path).latest()
        forest_dir = (record or {}).get("forest")
        forest = (
            StoredForest.load(spark, f"{path}/{forest_dir}") if forest_dir else None
        )
        if forest is None:
            raise FileNotFoundError(f"there is no complete churn model at {path}")
        _log.info("loading version %d of the model at %s", version, path)
        encoder = FeatureEncoder(tuple(record["features"]), tuple(record["categories"]))
        return cls(encoder, forest)


def with_probability(
    df: DataFrame, classifier: StoredForest | Transformer, column: str = "result"
) -> DataFrame:
    """Add a fitted classifier's churn probability to a DataFrame with a ``features`` vector."""
    if isinstance(classifier, StoredForest):
        return classifier.with_probability(df, vector_to_array("features"), column)
    churn_probability = vector_to_array("probability")[1].alias(column)
    return classifier.transform(df).select(*df.columns, churn_probability)
