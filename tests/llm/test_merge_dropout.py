"""Tests for BPE-dropout: parity with SentencePiece and a naive reference, and lossless decoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from sentencepiece import SentencePieceProcessor

from flagfall.llm import merge_dropout, queries
from flagfall.llm.merge_dropout import PieceVocabulary, is_dropped
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    edge_case_text_strategy,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library(piece_tokenizer):
    return SentencePieceProcessor(model_file=piece_tokenizer)


@pytest.fixture(scope="module")
def pieces(piece_tokenizer):
    return PieceVocabulary(Path(piece_tokenizer).read_bytes())


def encode(vocabulary, texts, dropout, key=7):
    return vocabulary.encode(
        pa.array(texts), np.full(len(texts), key, np.uint64), dropout
    ).to_pylist()


def reference_merge_dropout(tokenizer, text, dropout, key):
    """Apply BPE-dropout naively, rescanning all adjacent pairs for the best merge at each step."""
    symbols = list(enumerate(("▁" + text).replace(" ", "▁")))
    dropped_merges = set()
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = tokenizer.piece_to_id(left + right)
            if (
                piece_id != tokenizer.unk_id()
                and (position, piece_id) not in dropped_merges
            ):
                candidates.append(
                    (-tokenizer.get_score(piece_id), position, piece_id, i)
                )
        if not candidates:
            return [tokenizer.piece_to_id(symbol) for _, symbol in symbols]
        _, position, piece_id, i = min(candidates)
        if is_dropped(key, position, piece_id, dropout):
            dropped_merges.add((position, piece_id))
        else:
            symbols[i : i + 2] = [(position, tokenizer.id_to_piece(piece_id))]


@settings(max_examples=150, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
@example([*EDGE_CASE_TEXTS[1:], generate_text(1, 3000)])
def test_zero_dropout_matches_sentencepiece(pieces, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(pieces, texts, 0.0) == library.encode(texts)


@settings(max_examples=150, deadline=None)
@given(
    strategies.lists(edge_case_text_strategy, min_size=1, max_size=4),
    strategies.floats(0, 1),
)
@example(EDGE_CASE_TEXTS[1:], 0.3)
def test_every_segmentation_decodes_to_original_text(pieces, library, texts, dropout):
    encoded = encode(pieces, texts, dropout)
    assert [library.decode(token_ids) for token_ids in encoded] == texts
    decoded = pieces.decode(pa.array(encoded, pa.list_(pa.int32())))
    assert [data.decode() for data in decoded.to_pylist()] == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_short_and_long_segments_match_reference(pieces, library, dropout):
    texts = [
        generate_text(2, 25),
        "the " + generate_text(3, 25).replace(" ", ""),
        "x" + " " * 90,
    ]
    expected = [
        reference_merge_dropout(library, text, dropout, 2**63 + 5) for text in texts
    ]
    assert encode(pieces, texts, dropout, 2**63 + 5) == expected


def test_sampling_depends_on_seed_and_document_but_not_partitioning(
    spark, piece_tokenizer
):
    def sample_token_ids(seed, partitions):
        docs = make_documents_df(
            spark, [generate_text(4, 200)] * 4, partitions=partitions
        )
        rows = merge_dropout.encode(docs, piece_tokenizer, seed=seed).collect()
        return {row.doc_id: tuple(row.token_ids) for row in rows}

    baseline = sample_token_ids(1, 1)
    assert baseline == sample_token_ids(1, 3)
    assert len({*baseline.values(), *sample_token_ids(2, 1).values()}) == 8


def test_edge_case_documents_round_trip(spark, piece_tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 120_000), "twice", "twice"]
    docs = make_documents_df(spark, texts, [*range(len(texts) - 2), None, None])
    encoded_df = merge_dropout.encode(
        with_conflicting_columns(docs, "token_ids", "back"), piece_tokenizer
    )
    rows = merge_dropout.decode(encoded_df, piece_tokenizer, into="back").collect()
    assert len(rows) == len(texts) and all(row.back == row.text for row in rows)
    assert merge_dropout.encode(docs.limit(0), piece_tokenizer).collect() == []


def test_decode_handles_special_and_invalid_token_ids(spark, piece_tokenizer, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, [1, *hello_ids, 2]),
        (1, [*hello_ids, -1, None]),
        (2, [*hello_ids, lead_byte_id]),
        (3, None),
        (4, []),
    ]
    encoded_df = spark.createDataFrame(rows, "n int, token_ids array<int>")
    texts = [
        row.text for row in merge_dropout.decode(encoded_df, piece_tokenizer).collect()
    ]
    assert texts == ["Hello", "Hello ⁇  ⁇ ", "Hello�", None, ""]


def test_corpus_encoding_is_lossless(spark, small_dir):
    rows = queries.sampled_pieces(spark, small_dir).collect()
    assert len(rows) == 200 and all(
        r.lossless and r.n_tokens == len(r.token_ids) for r in rows
    )
