"""Tests comparing the permutation index with brute-force vector search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import queries
from flagfall.llm.permutation_index import (
    IndexConfig,
    InvertedFile,
    build_index,
    load_index,
    measure_recall,
    save_index,
    search,
    search_exact,
)
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors):
    columns = {"vec_id": range(len(vectors)), "embedding": list(vectors)}
    return spark.createDataFrame(pa.table(columns))


def recall(rows, vectors, k):
    """Return mean recall@k, asserting that ranks, ordering and scores are correct."""
    hits_by_query, recalls = defaultdict(list), []
    for row in sorted(rows):
        hits_by_query[row.query_id].append(row)
    assert sorted(hits_by_query) == list(range(0, len(vectors), 20))
    for query_id, hits in hits_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [hit.rank for hit in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        assert [hit.score for hit in hits] == pytest.approx(
            [scores[h.vec_id] for h in hits], 1e-12
        )
        exact_top_k = [
            n for n in np.argsort(-scores, kind="stable")[: k + 1] if n != query_id
        ][:k]
        recalls.append(len({hit.vec_id for hit in hits} & set(exact_top_k)) / k)
    return np.mean(recalls)


def test_recall_on_embeddings_dataset(spark, large_dir):
    rows = sorted(queries.read_table(spark, large_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall(queries.nearest_vectors(spark, large_dir).collect(), vectors, 20) >= 0.95
    )


@pytest.mark.parametrize("shape", ["uneven lengths", "off centre", "a third copies"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    elif shape == "off centre":
        vectors += 3
    else:
        vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors)
    index = build_index(
        vectors_df, IndexConfig(shard_components=2**17, block_components=2**13)
    )
    assert index.shards == 3
    assert (
        recall(
            search(index, vectors_df.filter("vec_id % 20 = 0"), 20).collect(),
            vectors,
            20,
        )
        >= 0.95
    )


def test_posting_lists_yield_footrule_distance_of_truncated_permutations(spark):
    vectors = np.random.default_rng(2).normal(size=(50, 6))
    index = build_index(table(spark, vectors), IndexConfig(pivots=16, prefix=5))
    pivots = index.pivots.value
    similarities = (vectors - pivots.centre) @ pivots.directions.T
    ranks = np.minimum(np.argsort(np.argsort(-similarities)), 5)
    inverted_file = InvertedFile(index.files.first().asDict(), pivots)
    distances = inverted_file.footrule(pivots.nearest(vectors[:1] - pivots.centre)[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        *[
            (None, [9.0, 9.0]),
            (0, [1.0, 2.0]),
            (0, [1.0, 2.0]),
            (7, [3.0]),
            (5, [1.0, 1.0]),
        ],
        *[(6, [-2.0, 0.0]), (6, [-1.0, 0.0])],
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "score", "rank"
    )
    hits = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 100"), 20
    ).collect()
    assert sorted(hits) == [(0, 1, 5, 3.0), (0, 2, 7, 3.0), (0, 3, 6, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_hits(spark, rows):
    index = build_index(spark.createDataFrame(rows, SCHEMA))
    assert (
        search(index, spark.createDataFrame([(0, [1.0])], SCHEMA), 20).collect() == []
    )


def test_measured_recall_matches_reference_after_save_and_load(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(2000, 32))
    vectors_df = table(spark, vectors)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    coarse_index = build_index(
        vectors_df, IndexConfig(pivots=8, prefix=3, shard_components=2**16)
    )
    hits = search(coarse_index, queries_df, 5).collect()
    assert recall(hits, vectors, 5) < 0.9

    save_index(coarse_index, str(tmp_path))
    loaded_index = load_index(spark, str(tmp_path))
    assert (loaded_index.shape, loaded_index.shards) == (coarse_index.shape, 2)
    assert recall(search_exact(loaded_index, queries_df, 5).collect(), vectors, 5) == 1
    measured_recalls = [
        row.recall for row in measure_recall(loaded_index, queries_df, 5).collect()
    ]
    assert np.mean(measured_recalls) == pytest.approx(recall(hits, vectors, 5))


def test_deduplicates_heavily_repeated_vector_id(spark):
    vectors_df = spark.range(30_000).selectExpr(
        "least(id, 9) AS vec_id", "array(1F, id) AS embedding"
    )
    index = build_index(vectors_df)
    assert index.shards == 1
    assert search(index, vectors_df.filter("vec_id = 1"), 1).collect() == [
        (1, 1, 9, 30_000.0)
    ]
