"""Tests for SimHash fingerprints, covering masks and clusters against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import example, given, settings

from flagfall.llm import queries
from flagfall.llm.components import connected_components
from flagfall.llm.covering import covering_masks, link_fingerprints
from flagfall.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    edge_case_text_strategy,
    with_conflicting_columns,
)
from tests.plans import get_formatted_plan


def direct_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    bit_counts = (
        (np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(fingerprints, node_ids):
    """Return the minimum node ID in each fingerprint's component, using all-pairs Hamming distances."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    labels = np.array(node_ids)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


@settings(deadline=None)
@given(edge_case_text_strategy)
@example(EDGE_CASE_TEXTS[7])
@example("Same words\x0bagain\x0cand " * 20_000)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 4) % 2**64 == direct_simhash(text)


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_combination_of_differing_bits(radius):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    uncovered = np.fromiter(map(sum, bit_combinations), np.uint64)
    for mask in covering_masks(radius):
        assert mask.bit_count() >= 32
        uncovered = uncovered[uncovered & np.uint64(mask) != 0]
    assert len(uncovered) == 0


def test_splitting_oversized_buckets_preserves_components(spark, no_broadcasts):
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values, chain = {
        flip_random_bits(2**63 + 99, rng.randint(1, 7)) for _ in range(1500)
    }, [12345]
    for step in range(120):
        chain.append(flip_random_bits(chain[-1], 5 if step % 30 == 29 else 4))
    values = np.array([*values.union(chain)], np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": values})), 4, 64
    )
    roots = dict(connected_components(edges).collect())
    assert [roots.get(value, value) for value in values] == brute_force_components(
        values, values
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    rows = [
        (9, None),
        (4, ""),
        (5, " \n"),
        (None, text),
        (8, text.upper()),
        (7, text + " more"),
    ]
    rows += [(2, "twice"), (2, "twice"), (None, "nameless")]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "document", "fingerprint", "_salt"
    )

    assignments = [
        (row.doc_id, row.component_id)
        for row in cluster_near_duplicates(docs).collect()
    ]
    assert sorted(assignments, key=str) == sorted(
        zip(ids, [4, 4, 4, 7, 7, 7, 2, 2, None]), key=str
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert not re.search(
        r"Exchange\nInput .*first#", get_formatted_plan(deduped_df)
    ), "texts are shuffled again"
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        2,
        4,
        7,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_corpus_clusters_match_brute_force(spark, typical_dir):
    ids, texts, *_ = zip(*sorted(queries.read_table(spark, typical_dir).collect()))
    fingerprints = list(map(direct_simhash, texts))
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        brute_force_components(fingerprints, ids),
    )
    assert sorted(queries.simhash_classes(spark, typical_dir).collect()) == list(
        expected
    )


def test_star_graph_with_highest_id_hub_forms_one_component(spark, no_broadcasts):
    edges = spark.range(5000).selectExpr("5000L AS node", "id AS lower")
    assert sorted(connected_components(edges).collect()) == [
        (n, 0) for n in range(1, 5001)
    ]
