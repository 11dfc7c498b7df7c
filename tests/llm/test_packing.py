"""Tests that sequence packing emits every token exactly once with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark import TaskContext
from tokenizers import Tokenizer

from flagfall.llm import queries
from flagfall.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from flagfall.operators.sizing import checkpoint_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def get_packed_lengths(lengths, config):
    pieces = (
        Piece(n, 0, length, np.zeros(length, "<u4")) for n, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in window.pieces]
        for window in pack_best_fit(pieces, config)
    ]


def get_sequence_lengths(rows):
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return sorted(lengths.values())


def test_best_fit_selects_tightest_window_and_closes_fullest():
    config = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    assert get_packed_lengths([6, 7, 2, 8, 4], config) == [[7, 2], [6, 4], [8]]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    config = PackingConfig(capacity=10, open_windows=1, max_padding=1)
    assert get_packed_lengths([6, 6, 6], config) == [[6, 4], [2, 6]]


@given(strategies.lists(strategies.integers(1, 50)), strategies.integers(1, 4))
def test_underfilled_window_count_is_bounded_by_open_windows(lengths, open_windows):
    window_sizes = [
        sum(window)
        for window in get_packed_lengths(
            lengths, PackingConfig(20, open_windows, max_padding=2)
        )
    ]
    assert sum(window_sizes) == sum(lengths) and max(window_sizes, default=0) <= 20
    assert sum(size < 18 for size in window_sizes) <= open_windows


def test_merges_underfilled_windows_across_multiple_levels(
    spark, word_tokenizer, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n % 23) for n in range(150)),
        "same",
        "same",
    ]
    doc_ids = [*range(len(texts) - 2), None, None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_ids, partitions=7), "start", "token_bytes"
    )
    config = PackingConfig(capacity=64, open_windows=3, max_padding=1, fan_in=2)
    rows = pack_documents(docs, word_tokenizer, 2, config).collect()

    packed_tokens = Counter(
        (row.doc_id, row.doc_tokens, position, token)
        for row in rows
        for position, token in enumerate(
            np.frombuffer(row.token_bytes, "<u4").tolist(), row.start
        )
    )
    assert packed_tokens == Counter(
        (doc_id, len(tokens), position, token)
        for doc_id, tokens in zip(doc_ids, map(ids_of, texts))
        for position, token in enumerate(tokens)
    )
    assert set(get_sequence_lengths(rows)[1:]) <= {63, 64}


@pytest.mark.parametrize(("text", "stored"), [("a b c", 4), ("a b c d", 16)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, word_tokenizer, ids_of, text, stored
):
    config = PackingConfig(capacity=16)
    pieces_df = pack_documents(
        make_documents_df(spark, [text]), word_tokenizer, 2, config
    )
    [row] = assemble_sequences(pieces_df, 9, config).collect()
    assert (
        np.frombuffer(row.token_bytes, "<u4").tolist()
        == (ids_of(text) + [9] * 16)[:stored]
    )
    assert (row.doc_ids, row.offsets) == ([0], [0])


def test_task_retry_produces_identical_output(spark, word_tokenizer):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionAbortedError("stopped by the test")

    docs = checkpoint_df(
        make_documents_df(spark, [generate_text(n, 30) for n in range(40)])
    )
    baseline, retried = (
        sorted(
            pack_documents(df, word_tokenizer, 2, PackingConfig(capacity=256)).collect()
        )
        for df in (docs, docs.mapInArrow(fail_first_attempt, docs.schema))
    )
    assert retried == baseline


def test_empty_input_returns_no_pieces(spark, word_tokenizer):
    assert (
        pack_documents(make_documents_df(spark, []), word_tokenizer, 2).collect() == []
    )


def test_packs_corpus_within_padding_limit(spark, small_dir, ids_of):
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in queries.read_table(spark, small_dir).collect()
    }
    rows = queries.packed_sequences(spark, small_dir).collect()
    for row in rows:
        token_ids = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(token_ids),
            len(tokens_by_doc[row.doc_id]),
        )
    lengths = get_sequence_lengths(rows)
    assert sum(lengths) == sum(map(len, tokens_by_doc.values()))
    assert lengths[1] >= 4096 - 16 and lengths[-1] <= 4096
