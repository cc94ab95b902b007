"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalcast.operators.sizing import broadcast_if_small, resize_and_materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given materialized (node, other) edges, map each `node` to the smallest node in its component, as `other`.

    The smallest node itself gets no row. Each iteration reconnects a node's smaller neighbours to the smallest of
    them and then applies one step of pointer jumping, which halves path lengths. Only aggregations and joins are
    used, so there is no limit on node degree.
    """
    edge_count = input_edges.count()
    edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    while True:
        parents = broadcast_if_small(
            edges.groupBy("node").agg(F.min("other").alias("parent")), edge_count
        )
        needs_reparenting = F.col("other") != F.col("parent")
        next_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("parent", "grandparent"), "parent", "left")
            .groupBy(
                F.when(needs_reparenting, F.col("other"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.coalesce("grandparent", "parent").alias("other"),
            )
            .agg(
                F.bool_or(needs_reparenting | F.col("grandparent").isNotNull()).alias(
                    "moved"
                )
            )
        )
        next_edges = resize_and_materialize(next_edges, edge_count)
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
