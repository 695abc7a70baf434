"""Connected components via hooking and pointer jumping, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.llm.frames import broadcast_if_small, materialize_and_count
from modelframes.operators.relational import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every connected non-root node, where the root is the component's lowest node id.

    ``edge_list`` has two columns of node ids. Each edge is directed from the higher id to the lower. In each iteration,
    a node's edge to its lowest parent jumps to that parent's own lowest parent, and its other parents are hooked to the
    same target. The edge count never grows, and no task has to hold all the edges of a high-degree node.
    """
    endpoints = F.greatest(*edge_list.columns).alias("node"), F.least(
        *edge_list.columns
    ).alias("parent")
    edges, n_edges = materialize_and_count(
        edge_list.select(*endpoints).where("node != parent").distinct()
    )
    while True:
        min_parents = broadcast_if_small(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), at_most=n_edges
        )
        joined = lookup_join(
            lookup_join(edges, min_parents, "node"),
            min_parents.toDF("lowest", "beyond"),
            "lowest",
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        updated_edges = joined.groupBy(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.coalesce("beyond", "lowest").alias("parent"),
        ).agg(F.bool_or(~is_min_parent | F.col("beyond").isNotNull()).alias("changed"))
        updated_edges, n_edges = materialize_and_count(updated_edges)
        edges = updated_edges.drop("changed")
        if not updated_edges.where("changed").count():
            return edges.toDF("node", "root")
