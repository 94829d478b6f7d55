"""Scalable connected components using iterative local contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when, xxhash64

from blotter.operators.joins import lookup_join
from blotter.storage.scratch import stage

LABEL_BYTES = 24


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in an edge list of integer ``one, other`` pairs.

    Each iteration merges every node into its lowest-hash neighbour, unless its own hash is lower.
    Edges are relabelled accordingly, and the graph shrinks quickly even along chains. High-degree
    nodes go through only partial aggregations and salted joins, which limits skew. Each iteration
    is staged, so query plans stay short and a lost executor costs at most one iteration.
    """
    edges_df = graph_df.select("one", "other")
    mappings, edge_count = [], edges_df.count()
    while edge_count or not mappings:
        mappings.append(stage(_min_hash_neighbours(edges_df)))
        n_bytes = 2 * edge_count * LABEL_BYTES
        mapped_df = rename(
            rename(edges_df, "one", mappings[-1], n_bytes),
            "other",
            mappings[-1],
            n_bytes,
        )
        contracted_df = mapped_df.filter("one != other").selectExpr(
            "least(one, other) one", "greatest(one, other) other"
        )
        edges_df = stage(contracted_df.distinct())
        edge_count = edges_df.count()
    labels_df = mappings.pop()
    while mappings:
        labels_df = stage(rename(mappings.pop(), "component", labels_df))
    return labels_df


def rename(
    df: DataFrame, column: str, labels_df: DataFrame, label_bytes: int | None = None
) -> DataFrame:
    """Replace node ids in ``column`` with component ids, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        col("node").alias(column), col("component").alias("renamed")
    )
    joined_df = lookup_join(
        df, lookup_df, [column], df.columns, table_bytes=label_bytes
    )
    return joined_df.withColumn(column, coalesce("renamed", column)).drop("renamed")


def _min_hash_neighbours(edges_df: DataFrame) -> DataFrame:
    parent = when(xxhash64("one") < xxhash64("other"), col("one")).otherwise(
        col("other")
    )
    nodes_df = edges_df.select(
        explode(array("one", "other")).alias("node"), parent.alias("first")
    )
    return nodes_df.groupBy("node").agg(
        min_by("first", xxhash64("first")).alias("component")
    )
