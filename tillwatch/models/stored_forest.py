"""Store a fitted forest as a node table, so that no JVM has to hold or copy the whole model.

MLlib's model uses several objects per node. It copies all of them on the driver to save or load
them, and serialises them for every scoring task. Here the nodes are written once, right after
fitting. Saving copies the table on the executors, and scoring broadcasts trees in bounded batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, split_part

from tillwatch.models import tree_paths
from tillwatch.models.lean_forest import LeanForestModel
from tillwatch.session import checkpoint, new_run_folder, run_concurrently
from tillwatch.sources.files import Folder, escape_glob_path

# Forests with more nodes than this are written from the driver with a separate save per tree.
NODES_PER_WRITE = 250_000

_NODE_SCHEMA = (
    "id int, impurityStats array<double>, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)
_SUMMARY_FILE = "summary.json"
_MLLIB_PARTS = ("metadata", "treesMetadata", "data")


@dataclass(frozen=True)
class StoredForest:
    """A forest's ``nodes`` table, with per-tree node counts and feature importances."""

    nodes: DataFrame
    tree_sizes: list[int]
    importances: list[float]
    max_depth: int
    _shared: dict[range, Broadcast] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def of(cls, spark: SparkSession, model: LeanForestModel) -> StoredForest:
        """Write an MLlib forest to shared storage. The result holds no reference to ``model``."""
        folder = new_run_folder(spark, "forest")
        trees = model.java_trees()
        tree_sizes = [tree.numNodes() for tree in trees]
        if sum(tree_sizes) <= NODES_PER_WRITE:
            model.save(folder)
            reader = spark.read.schema(f"treeID int, nodeData struct<{_NODE_SCHEMA}>")
            saved_df = reader.parquet(f"{escape_glob_path(folder)}/data").select(
                "treeID", "nodeData.*"
            )
        else:
            run_concurrently(
                spark, [partial(t.save, f"{folder}/{n}") for n, t in enumerate(trees)]
            )
            tree_id = split_part("_metadata.file_path", lit("/"), lit(-3)).cast("int")
            saved_df = spark.read.schema(_NODE_SCHEMA).parquet(
                f"{escape_glob_path(folder)}/*/data"
            )
            saved_df = saved_df.withColumn("treeID", tree_id)
        nodes = saved_df.selectExpr(
            "treeID AS tree",
            "id",
            "leftChild AS left",
            "rightChild AS right",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "impurityStats[0] AS stayed",
            "impurityStats[1] AS churned",
        )
        return cls(
            nodes,
            tree_sizes,
            model.featureImportances.toArray().tolist(),
            model.getMaxDepth(),
        )

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, num_features: int, max_depth: int
    ) -> StoredForest:
        """Store a node table and compute importances from ``gain``, each split's impurity decrease."""
        folder = new_run_folder(nodes.sparkSession, "forest")
        nodes.write.parquet(folder)
        nodes = nodes.sparkSession.read.schema(nodes.schema).parquet(
            escape_glob_path(folder)
        )
        # Sum as decimals so that the result does not depend on summation order.
        gain = F.sum(col("gain").cast("decimal(28, 12)")).cast("double").alias("gain")
        totals = (
            nodes.groupBy("tree", "feature")
            .agg(count("*").alias("nodes"), gain)
            .toArrow()
        )
        tree, feature, counts, gains = (column.to_numpy() for column in totals.columns)
        gains_by_tree = np.zeros((tree.max() + 1, num_features))
        np.add.at(gains_by_tree, (tree, feature), gains)
        importances = sum(gains / (gains.sum() or 1) for gains in gains_by_tree)
        tree_sizes = np.bincount(tree, counts).astype(int).tolist()
        return cls(
            nodes.drop("gain"),
            tree_sizes,
            (importances / (importances.sum() or 1)).tolist(),
            max_depth,
        )

    @classmethod
    def joined(cls, forests: Iterable[StoredForest]) -> StoredForest:
        """Concatenate several forests into one, preserving tree order."""
        first, *others = forests
        if not others:
            return first
        nodes = first.nodes
        tree_sizes = list(first.tree_sizes)
        importances = np.multiply(first.importances, len(tree_sizes))
        for forest in others:
            nodes = nodes.unionByName(
                forest.nodes.withColumn("tree", col("tree") + len(tree_sizes))
            )
            tree_sizes += forest.tree_sizes
            importances += np.multiply(forest.importances, len(forest.tree_sizes))
        return cls(
            nodes,
            tree_sizes,
            (importances / (importances.sum() or 1)).tolist(),
            first.max_depth,
        )

    def getMaxDepth(self) -> int:
        """Return the maximum depth used for fitting. The name matches MLlib's getter."""
        return self.max_depth

    def save(self, path: str) -> None:
        """Write the forest to a new folder. The summary is written last as a completion marker."""
        self.nodes.write.parquet(f"{path}/nodes")
        summary = {
            name: getattr(self, name)
            for name in ("tree_sizes", "importances", "max_depth")
        }
        Folder(self.nodes.sparkSession, path).write_json(_SUMMARY_FILE, summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredForest | None:
        """Load a forest saved by this class or MLlib; return ``None`` if missing or incomplete."""
        folder = Folder(spark, path)
        if folder.exists(_SUMMARY_FILE) and folder.exists("nodes"):
            nodes = spark.read.parquet(f"{escape_glob_path(path)}/nodes")
            forest = cls(nodes, **folder.read_json(_SUMMARY_FILE))
            return forest if nodes.count() == sum(forest.tree_sizes) else None
        if all(map(folder.exists, _MLLIB_PARTS)):
            return cls.of(spark, LeanForestModel.load(path))
        return None

    def with_votes(
        self,
        df: DataFrame,
        add_votes: Callable[[Broadcast, Column], Column],
        output_col: str,
    ) -> DataFrame:
        """Add the total votes of all trees, accumulated by ``add_votes`` one tree group at a time.

        Non-streaming input is checkpointed between groups, so that a task holds only one group.
        """
        df = df.withColumn(output_col, array(lit(0.0), lit(0.0)))
        for tree_ids in self._groups():
            if tree_ids.start and not df.isStreaming:
                df = checkpoint(df)
            if tree_ids not in self._shared:
                nodes = tree_paths.ForestNodes.read(self.nodes, tree_ids)
                self._shared[tree_ids] = df.sparkSession.sparkContext.broadcast(nodes)
            df = df.withColumn(
                output_col, add_votes(self._shared[tree_ids], col(output_col))
            )
        return df

    def with_probability(
        self, df: DataFrame, feature_values: Column, output_col: str
    ) -> DataFrame:
        """Add the churn probability for the ``feature_values`` array, matching MLlib's result."""
        votes_df = self.with_votes(
            df, partial(tree_paths.votes, feature_values), "_votes"
        )
        return votes_df.withColumn(output_col, churn_vote_share(col("_votes"))).drop(
            "_votes"
        )

    def _groups(self) -> Iterator[range]:
        first_tree = num_nodes = 0
        for tree, size in enumerate(self.tree_sizes):
            if num_nodes and num_nodes + size > tree_paths.MAX_NODES:
                yield range(first_tree, tree)
                first_tree, num_nodes = tree, 0
            num_nodes += size
        yield range(first_tree, len(self.tree_sizes))


def churn_vote_share(votes: Column, pair_index: Column | int = 0) -> Column:
    """Return the churn share of one pair in a flat array of (stay, churn) vote pairs."""
    stay = votes[2 * pair_index]
    churn = votes[2 * pair_index + 1]
    return churn / (stay + churn)
