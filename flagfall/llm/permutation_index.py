"""Approximate maximum inner product search (MIPS) with a permutation index.

Each vector is represented by the ranking of its nearest pivots, and vectors with similar rankings
are close to each other (Amato and Savino, 2008). Each pivot has a posting list of the vectors that
rank it, which is used to compute their Spearman footrule distance to a query. Only the closest
candidates are then scored exactly.

The index is sharded by vector id, not by pivot, into inverted files of bounded size, so dense
regions and heavily duplicated vectors do not cause skew. Queries run against each shard in blocks.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.relations import materialize
from flagfall.llm.saved_arrays import load_arrays, save_arrays
from flagfall.llm.shipping import ship_package

# Each inverted file is a row of several MB, and Parquet buffers 100 rows before checking their size.
FILES_PER_PART = 8

# Vector ids and scores for one query in one shard, in descending score order.
Hits = tuple[np.ndarray, np.ndarray]

_INVERTED_FILE_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        *(
            (name, pa.binary())
            for name in ("ids", "vectors", "list_bounds", "rows", "weights")
        ),
    ]
)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing parameters. More pivots and a longer prefix improve ranking at a higher cost."""

    pivots: int = 1024
    # Number of nearest pivots used to represent each vector.
    prefix: int = 96
    # Maximum sample size for pivot selection. All vectors are still indexed.
    sample_rows: int = 4096
    # Approximate total number of vector components per inverted file and per query block.
    # The files are replicated for every block, so blocks are as large as a task can handle.
    shard_components: int = 2**19
    block_components: int = 2**21


@dataclass(frozen=True)
class Pivots:
    """Pivot directions from the data centroid. Centering the candidates preserves query rankings."""

    centre: np.ndarray
    directions: np.ndarray
    prefix: int

    @classmethod
    def choose(cls, sample: np.ndarray, config: IndexConfig) -> "Pivots":
        """Select pivots from the sample by farthest-first traversal, using cosine similarity."""
        centroid = sample.sum(axis=0) / max(len(sample), 1)
        directions = _l2_normalize(sample - centroid)
        max_similarity = np.full(len(sample), -np.inf)
        selected = []
        for _ in range(min(config.pivots, len(sample))):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, directions @ directions[selected[-1]]
            )
            max_similarity[selected[-1]] = np.inf
        return cls(centroid, directions[selected], min(config.prefix, len(selected)))

    @property
    def weights(self) -> np.ndarray:
        """The distance from each prefix rank to the rank shared by all pivots outside the prefix."""
        return np.arange(self.prefix, 0, -1, dtype=np.int16)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots by angle, nearest first."""
        chunks = np.array_split(_l2_normalize(vectors), len(vectors) // 1024 + 1)
        rankings = (np.argsort(-chunk @ self.directions.T, axis=1) for chunk in chunks)
        return np.concatenate(
            [ranking[:, : self.prefix].astype(np.uint16) for ranking in rankings]
        )


@dataclass(frozen=True)
class PermutationIndex:
    """A materialized table with one inverted file per row, and the pivots shared by all of them."""

    files: DataFrame
    shards: int
    pivots: Broadcast
    shape: IndexConfig


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> PermutationIndex:
    """Build an index over the ``embedding`` column, keyed by ``vec_id``.

    Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or
    non-finite component. Duplicate ids keep the lexicographically greatest vector. Shorter vectors
    are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    ship_package(vectors.sparkSession)
    valid_vectors = materialize(_clean_vectors(vectors))
    count, dim = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = (
        valid_vectors.orderBy(F.xxhash64("vec_id")).limit(config.sample_rows).toArrow()
    )
    selected_pivots = Pivots.choose(_to_matrix(sample, dim)[1], config)
    pivots = vectors.sparkSession.sparkContext.broadcast(selected_pivots)

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        arrays = InvertedFile.arrays_of(*_to_matrix(table, dim), pivots.value)
        return pa.table(
            [[key[0].as_py()], *([array.tobytes()] for array in arrays)],
            schema=_INVERTED_FILE_SCHEMA,
        )

    num_shards = _num_partitions(count, max(dim, 64), config.shard_components)
    grouped = valid_vectors.withColumn("shard", _hash_partition_id(num_shards)).groupBy(
        "shard"
    )
    files = materialize(
        grouped.applyInArrow(build_shard, from_arrow_schema(_INVERTED_FILE_SCHEMA)),
        FILES_PER_PART,
    )
    return PermutationIndex(files, num_shards, pivots, config)


def save_index(index: PermutationIndex, path: str) -> None:
    """Save an index to a new directory. Pivots are written last, so a partial index cannot be loaded."""
    writer = index.files.write.option("maxRecordsPerFile", FILES_PER_PART)
    writer.parquet(f"{path}/files", compression="zstd")
    pivots = index.pivots.value
    arrays = {
        "centre": pivots.centre,
        "directions": pivots.directions,
        "shards": index.shards,
    }
    save_arrays(
        index.files.sparkSession, f"{path}/pivots", **arrays, **asdict(index.shape)
    )


def load_index(spark: SparkSession, path: str) -> PermutationIndex:
    """Load an index written by ``save_index``."""
    ship_package(spark)
    arrays = load_arrays(spark, f"{path}/pivots")
    config = IndexConfig(
        **{field.name: arrays[field.name].item() for field in fields(IndexConfig)}
    )
    directions = arrays["directions"]
    pivots = Pivots(arrays["centre"], directions, min(config.prefix, len(directions)))
    files = spark.read.parquet(f"{path}/files")
    num_shards = arrays["shards"].item()
    return PermutationIndex(
        files, num_shards, spark.sparkContext.broadcast(pivots), config
    )


def search(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find the approximate top ``k`` vectors for each query, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by ascending id. Queries are cleaned as in ``build_index``.
    """
    return _search_shards(index, queries, k, InvertedFile.search_block)


def search_exact(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact top ``k`` vectors by brute force. Otherwise behaves like ``search``."""
    return _search_shards(index, queries, k, InvertedFile.scan_block)


def measure_recall(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    """Compute the recall@k of ``search`` for each ``query_id`` that has candidates.

    Returns ``n_true``, ``n_found`` and ``recall``. Use it to tune an ``IndexConfig`` for new data.
    """
    join_keys = ["query_id", "vec_id"]
    approx_hits = search(index, queries, k).select(
        *join_keys, F.lit(True).alias("found")
    )
    return (
        search_exact(index, queries, k)
        .join(approx_hits, join_keys, "left")
        .groupBy("query_id")
        .agg(F.count("*").alias("n_true"), F.count("found").alias("n_found"))
        .withColumn("recall", F.col("n_found") / F.col("n_true"))
    )


class InvertedFile:
    """One shard's vectors, sorted by id, with a posting list for each pivot."""

    # Number of candidates per requested result to score exactly in the first round.
    FIRST_CANDIDATES = 8

    def __init__(self, record: dict, pivots: Pivots):
        self._pivots = pivots
        self._ids = np.frombuffer(record["ids"], np.int64)
        self._vectors = np.frombuffer(record["vectors"], np.float64).reshape(
            len(self._ids), -1
        )
        self._lengths = np.linalg.norm(self._vectors - pivots.centre, axis=1)
        offsets = np.frombuffer(record["list_bounds"], np.int64)
        self._rows = np.split(np.frombuffer(record["rows"], np.int32), offsets)
        self._weights = np.split(np.frombuffer(record["weights"], np.int16), offsets)

    @staticmethod
    def arrays_of(
        ids: np.ndarray, vectors: np.ndarray, pivots: Pivots
    ) -> list[np.ndarray]:
        """Build the column arrays of the inverted file for these vectors."""
        pivot_ids = pivots.nearest(vectors - pivots.centre).ravel()
        order = np.argsort(pivot_ids, kind="stable")
        offsets = np.searchsorted(
            pivot_ids[order], np.arange(1, len(pivots.directions))
        )
        rows, ranks = np.divmod(order, pivots.prefix)
        return [ids, vectors, offsets, rows.astype(np.int32), pivots.weights[ranks]]

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Compute each row's footrule distance to the query: the sum of absolute rank differences.

        Weights are zero outside the prefix and ``|a - b| = a + b - 2 min(a, b)``, so only the
        posting lists of the query's own pivots need to be read.
        """
        pivot_ids = prefix.tolist()
        posting_lists = [self._rows[pivot] for pivot in pivot_ids]
        query_weights = np.repeat(
            self._pivots.weights, [len(postings) for postings in posting_lists]
        )
        min_weights = np.minimum(
            np.concatenate([self._weights[pivot] for pivot in pivot_ids]), query_weights
        )
        overlap = np.bincount(
            np.concatenate(posting_lists), min_weights, len(self._ids)
        )
        return len(prefix) * (len(prefix) + 1) - 2 * overlap

    def search_block(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[Hits]:
        """Return the approximate top ``k`` hits for each query, using the posting lists.

        Candidates are scored in footrule order. The candidate count keeps doubling as long as the
        previous round changed more than 5% of the results.
        """
        prefixes = self._pivots.nearest(queries)
        return [
            self._search(*query_args, k)
            for query_args in zip(query_ids, queries, prefixes)
        ]

    def scan_block(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[Hits]:
        """Return the exact top ``k`` hits for each query by scoring every vector."""
        hits = []
        for query_id, query in zip(query_ids, queries):
            scores = (self._vectors * query).sum(axis=1)
            order = np.argsort(-scores, kind="stable")[: k + 1]
            top_rows = order[self._ids[order] != query_id][:k]
            hits.append((self._ids[top_rows], scores[top_rows]))
        return hits

    def _search(
        self, query_id: int, query: np.ndarray, prefix: np.ndarray, k: int
    ) -> Hits:
        distances = self.footrule(prefix)
        # Footrule distance only estimates the angle, whose effect on the score scales with the norm.
        order = np.argsort(
            (distances - distances.mean()) * self._lengths, kind="stable"
        )
        order = order[self._ids[order] != query_id]
        top_rows = order[:0]
        scores = np.empty(0)
        num_scored = 0
        while num_scored < len(order):
            candidates = order[
                num_scored : max(2 * num_scored, self.FIRST_CANDIDATES * k)
            ]
            rows = np.concatenate([top_rows, candidates])
            scores = np.concatenate(
                [scores, (self._vectors[candidates] * query).sum(axis=1)]
            )
            top_indices = np.lexsort((rows, -scores))[:k]
            converged = 20 * np.count_nonzero(top_indices >= len(top_rows)) <= k
            top_rows = rows[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(candidates)
            if converged:
                break
        return self._ids[top_rows], scores


def _search_shards(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    search_fn: Callable[..., list[Hits]],
) -> DataFrame:
    """Run ``search_fn`` on every (shard, query block) pair and keep the top ``k`` hits per query."""
    pivots = index.pivots
    dim = len(index.pivots.value.centre)
    valid_queries = materialize(_clean_vectors(queries))
    num_blocks = _num_partitions(
        valid_queries.count(), max(dim, 64), index.shape.block_components
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _HITS_SCHEMA.empty_table()
        inverted_file = InvertedFile(shard.to_pylist()[0], pivots.value)
        query_ids, vectors = _to_matrix(block, dim)
        hit_ids, scores = zip(*search_fn(inverted_file, query_ids, vectors, k))
        hit_query_ids = np.repeat(query_ids, [len(ids) for ids in hit_ids])
        return pa.table(
            [hit_query_ids, np.concatenate(hit_ids), np.concatenate(scores)],
            schema=_HITS_SCHEMA,
        )

    files = index.files.withColumn("block", _explode_partition_ids(num_blocks))
    query_blocks = valid_queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(index.shards),
        }
    )
    cogrouped = files.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_shard, from_arrow_schema(_HITS_SCHEMA))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id.

    Each task aggregates its own duplicates first, so a hot id does not inflate any shard.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    grouped = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.max("embedding").alias("embedding"))


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors, zero-padded or truncated to ``dim``."""
    table = table.sort_by("vec_id")
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((table.num_rows, lengths.max(initial=dim)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), vectors[:, :dim]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _num_partitions(count: int, dim: int, components_per_partition: int) -> int:
    return max(math.ceil(count * dim / components_per_partition), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1).cast("long"))
    )
