"""Record linkage: group merchant keys that have used the same terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillwatch.operators.skew import lookup_join
from tillwatch.session import checkpoint


def link_by_terminal(dated_sales: DataFrame) -> DataFrame:
    """Return each merchant key with its group and whether the group sold after the key's last sale."""
    terminal_usage = checkpoint(
        dated_sales.groupBy("reg_no", "term_id").agg(
            F.max("sale_date").alias("last_sale_date")
        )
    )
    last_sales = terminal_usage.groupBy("reg_no").agg(
        F.max("last_sale_date").alias("last_sale_date")
    )

    members = connected_components(_build_terminal_edges(terminal_usage)).toDF(
        "reg_no", "group_key"
    )
    linked_merchants = checkpoint(members.join(last_sales, "reg_no"))
    group_stats = linked_merchants.groupBy("group_key").agg(
        count("*").alias("group_size"),
        F.max("last_sale_date").alias("group_last_sale_date"),
    )
    enriched_df = lookup_join(
        linked_merchants.drop("last_sale_date"), group_stats, ["group_key"], "inner"
    )

    group_last_sale = coalesce("group_last_sale_date", "last_sale_date")
    return last_sales.join(enriched_df, "reg_no", "left").select(
        "reg_no",
        coalesce("group_key", "reg_no").alias("group_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "last_sale_date",
        group_last_sale.alias("group_last_sale_date"),
        (group_last_sale > col("last_sale_date")).alias("continued"),
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Assign each connected ``node`` to a ``component``, identified by its smallest node.

    ``raw_edges`` has two columns, the endpoints of an edge. Implements the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and a path of n nodes takes about log n iterations, not n.
    """
    endpoint_cols = raw_edges.columns
    edges = checkpoint(
        raw_edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .where(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _build_terminal_edges(terminal_usage: DataFrame) -> DataFrame:
    """Connect each merchant key on a shared terminal to the smallest one: n - 1 edges for n keys."""
    terminal_usage = terminal_usage.where(col("term_id").isNotNull()).select(
        "term_id", "reg_no"
    )
    shared_terminals = (
        terminal_usage.groupBy("term_id")
        .agg(F.min("reg_no").alias("first_key"), count("*").alias("keys"))
        .where(col("keys") > 1)
    )
    return lookup_join(terminal_usage, shared_terminals, ["term_id"], "inner").select(
        "reg_no", "first_key"
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it is smaller."""
    joined_df = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = lookup_join(
        edges, _find_min_neighbours(edges, "high"), ["high"], "inner"
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("points_down").alias("down")
    )
    return degrees.where((col("down") == 1) & (col("n") > 1)).isEmpty()
