"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.relations import lookup_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots are omitted.

    Edges point from a ``node`` to a ``lower`` one. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star. In practice this takes a logarithmic number of
    iterations, and the edge count never grows. Only minima are aggregated per node, and both steps
    distribute a node's edges by their other endpoint, so high-degree nodes do not cause task skew.
    """
    edges = materialize(edges.select("node", "lower").distinct())
    while True:
        # Large-star: redirect each edge to the minimum neighbour of its lower endpoint.
        min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
        large_star_edges = materialize(
            lookup_join(edges, min_neighbours, ["lower"], "node", "left").select(
                "node",
                F.coalesce("lowest", "lower").alias("lower"),
                F.col("lowest").isNotNull().alias("moved"),
            )
        )
        # Small-star: connect each node and its other lower neighbours to its minimum neighbour.
        is_relinked = F.col("lower") != F.col("lowest")
        edges = materialize(
            lookup_join(
                large_star_edges, _min_neighbours(large_star_edges), ["node"], "lower"
            )
            .groupBy(
                F.when(is_relinked, F.col("lower"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.col("lowest").alias("lower"),
            )
            .agg(F.bool_or(F.col("moved") | is_relinked).alias("moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.select("node", F.col("lower").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("lower").alias("lowest")))
