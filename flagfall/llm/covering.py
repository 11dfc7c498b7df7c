"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit position is assigned a non-zero binary vector of length ``radius + 1``. Every such vector
v defines a hash table whose mask selects the positions whose vector has an odd dot product with v.
At most ``radius`` differing bits cannot span all dimensions, so some v is orthogonal to them all,
and the two fingerprints share a key in its table. There are therefore no false negatives.
"""

import random
from collections.abc import Iterator
from functools import cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.relations import lookup_join, materialize
from flagfall.llm.shipping import ship_package

ALL_BITS = 2**64 - 1
# The number of hash tables doubles each time the radius increases by one.
MAX_RADIUS = 6
BUCKET_ROWS = 2048

_BUCKET_KEYS = ["mask", "key"]


@cache
def covering_masks(radius: int, bits: int = ALL_BITS) -> tuple[int, ...]:
    """Return submasks of ``bits`` such that any ``radius`` bits are all excluded by some mask.

    This holds for any assignment of vectors to bits. Several seeded assignments are tried, and the
    one with the highest minimum popcount is used, as sparse masks make unrelated values collide.
    """
    positions = [position for position in range(64) if (bits >> position) & 1]
    vectors = range(1, 2 ** (radius + 1))
    rng = random.Random(bits)

    def sample_masks() -> set[int]:
        cycles, remainder = divmod(len(positions), len(vectors))
        assigned = list(
            zip(positions, [*vectors] * cycles + rng.sample(vectors, remainder))
        )
        return {
            sum(((vec & v).bit_count() & 1) << pos for pos, vec in assigned)
            for v in vectors
        }

    best = max(
        (sample_masks() for _ in range(32)),
        key=lambda masks: min(map(int.bit_count, masks)),
    )
    return tuple(sorted(best))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (``node``, ``lower``) that transitively connect all pairs within ``radius``.

    ``fingerprints`` must be unique on ``fingerprint``. Buckets larger than ``max_bucket_rows`` are
    split repeatedly, using covering masks over the bits in which their members can still differ,
    until all fit. Each bucket then emits a spanning forest instead of all its matching pairs.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS}")
    if max_bucket_rows < 2 ** (radius + 2):
        raise ValueError("Buckets this small have too few differing bits to be split")
    ship_package(fingerprints.sparkSession)

    def link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                find_spanning_edges(batch["members"], radius), ["node", "lower"]
            )

    masks = F.explode(F.lit(_refine_mask(0, radius)).cast("array<long>"))
    pending = fingerprints.select("fingerprint", masks.alias("mask"))
    buckets = []
    while pending is not None:
        entries = pending.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_rows)
        )
        small_buckets = lookup_join(
            entries, oversized, _BUCKET_KEYS, "fingerprint", "left_anti"
        ).groupBy(*_BUCKET_KEYS)
        buckets.append(
            small_buckets.agg(F.collect_set("fingerprint").alias("members")).select(
                "members"
            )
        )
        pending = _split_oversized_buckets(entries, oversized, radius)
    candidate_buckets = reduce(DataFrame.union, buckets).filter(F.size("members") > 1)
    return candidate_buckets.mapInArrow(link_buckets, "node long, lower long")


def find_spanning_edges(buckets: pa.Array, radius: int) -> list[np.ndarray]:
    """Link fingerprints to their component's minimum by union-find over in-bucket matches."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    bits = values.view(np.uint64)
    nodes, node_ids = np.unique(values, return_inverse=True)
    parents = np.arange(len(nodes))
    left = np.arange(len(values))
    for offset in count(1):
        left = left[left + offset < ends[left]]
        if not len(left):
            break
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        _union_sets(parents, node_ids[matches], node_ids[matches + offset])
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return [nodes[roots != nodes], roots[roots != nodes]]


def _split_oversized_buckets(
    entries: DataFrame, oversized: DataFrame, radius: int
) -> DataFrame | None:
    """Pair members of oversized buckets with each refined mask, or return None if all fit."""
    # Safe to collect: the mask count depends on the radius and split depth, not the row count.
    masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    if not masks:
        return None
    refined_masks = pa.table(
        {"mask": masks, "finer": [_refine_mask(mask, radius) for mask in masks]}
    )
    members = (
        lookup_join(entries, oversized, _BUCKET_KEYS, "fingerprint", "left_semi")
        .drop("key")
        .distinct()
    )
    return (
        materialize(members)
        .join(F.broadcast(entries.sparkSession.createDataFrame(refined_masks)), "mask")
        .select("fingerprint", F.explode("finer").alias("mask"))
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each covering mask of its unset bits, returning signed integers."""
    extended = (mask | submask for submask in covering_masks(radius, ~mask & ALL_BITS))
    return [((bits + 2**63) & ALL_BITS) - 2**63 for bits in extended]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        np.minimum.at(parents, left, right)
