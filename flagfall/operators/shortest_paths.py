"""All-pairs shortest paths in a directed graph."""

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.operators.sizing import Snapshot, create_snapshot

# A path's cost packs its hop count into these low bits and its length into the high bits, so a
# single integer minimum finds the shortest path and breaks ties by fewest hops.
_HOP_BITS = 20


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest ``length``, its fewest ``hops`` and any ``direct`` length per connected pair.

    ``edges`` has one row per (``origin``, ``target``) pair, no self-loops, and a positive integer
    ``length``. Each pass doubles the hop limit. A shortest path that exceeds the previous limit
    must start with a shortest path of exactly that many hops, so only those paths are extended.
    """
    paths = _checkpoint_paths(
        edges.selectExpr(
            "origin",
            "target",
            f"bigint(length) * {2**_HOP_BITS} + 1 AS cost",
            "length AS direct",
        )
    )
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    hop_limit = 1
    while paths.figures["most_hops"] == hop_limit:
        # Repartition explicitly because this join has a small input but a large fan-out.
        prefixes = paths.rows.filter(f"hops = {hop_limit}").repartition(
            num_partitions, "origin"
        )
        suffixes = paths.join_side.selectExpr(
            "origin AS via", "target", "cost AS tail_cost"
        )
        extended_paths = (
            prefixes.selectExpr("origin", "target AS via", "cost")
            .join(suffixes, "via")
            .filter("origin != target")
            .selectExpr("origin", "target", "cost + tail_cost AS cost")
        )
        candidates = paths.rows.unionByName(extended_paths, allowMissingColumns=True)
        shortest_paths = aggregate(
            candidates, ["origin", "target"], cost="min(cost)", direct="min(direct)"
        )
        paths = _checkpoint_paths(shortest_paths)
        hop_limit = hop_limit * 2
    return paths.rows.select("origin", "target", "length", "hops", "direct")


def _checkpoint_paths(paths: DataFrame) -> Snapshot:
    unpacked = with_columns(
        paths, length=f"cost >> {_HOP_BITS}", hops=f"int(cost & {2**_HOP_BITS - 1})"
    )
    return create_snapshot(unpacked, most_hops="max(hops)")
