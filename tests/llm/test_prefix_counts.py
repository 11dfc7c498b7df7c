"""Tests that stored prefix token counts match tokenizing each prefix from scratch."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flagfall.llm import prefix_counts, queries
from flagfall.llm.prefix_counts import PrefixCounter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    edge_case_text_strategy,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def count(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(byte_tokenizer):
    return PrefixCounter(Path(byte_tokenizer).read_bytes())


@settings(max_examples=300, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=3))
@example([text[:300] for text in EDGE_CASE_TEXTS[1:]])
@example(
    [
        " internationalization responsibilities",
        "=" * 150,
        generate_text(1, 60).replace(" ", ""),
    ]
)
@example(["\n\n'll", "we\t\t're", "a \n\n've\n\n'll go"])
def test_prefix_counts_match_reference_tokenizer(counter, count, texts):
    for text, steps in zip(
        texts, counter.steps(pa.array(texts)).to_pylist(), strict=True
    ):
        expected = [count(text[: n + 1]) for n in range(len(text))]
        assert np.cumsum(np.frombuffer(steps, np.int8)).tolist() == expected


def test_truncate_returns_longest_prefix_within_budget(spark, byte_tokenizer, count):
    # Token counts are not monotonic: within a long word they can exceed the budget, then drop.
    text = "An internationalization of responsibilities 😀 is over."
    steps_df = prefix_counts.with_count_steps(
        make_documents_df(spark, [text] * 14), byte_tokenizer
    )
    for row in prefix_counts.truncate(steps_df, F.col("doc_id")).collect():
        max_length = max(
            n for n in range(len(text) + 1) if count(text[:n]) <= row.doc_id
        )
        assert (row.fit_text, row.fit_tokens) == (
            text[:max_length],
            count(text[:max_length]),
        )
        assert row.over_limit == (count(text) > row.doc_id)


def test_stored_steps_give_prefix_counts_without_text_column(
    spark, byte_tokenizer, count, tmp_path
):
    text = generate_text(2, 30)
    lengths = [None, -3, 0, 17, 10_000]
    steps_df = prefix_counts.with_count_steps(
        make_documents_df(spark, [text] * 5, lengths), byte_tokenizer
    )
    steps_df.drop("text").write.parquet(str(tmp_path / "steps"))
    counts_df = spark.read.parquet(str(tmp_path / "steps")).select(
        "doc_id", prefix_counts.tokens_in_prefix("count_steps", F.col("doc_id"))
    )
    assert dict(counts_df.collect()) == dict(
        zip(lengths, [0, 0, 0, count(text[:17]), count(text)])
    )


def test_counts_tokens_for_edge_case_rows(spark, byte_tokenizer, count):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 350_000),
        "z" * 100_000,
        "twice",
        "twice",
    ]
    docs = make_documents_df(spark, texts, [*range(len(texts) - 2), None, None])
    docs = with_conflicting_columns(docs, "count_steps", "n_tokens", "Answer")
    steps_df = prefix_counts.with_count_steps(docs, byte_tokenizer)
    rows = prefix_counts.with_budget_stats(steps_df, 5).collect()
    assert len(rows) == len(texts)
    assert all(
        row.n_tokens == count(row.text) and row.Answer == "clash" for row in rows
    )
    assert prefix_counts.with_budget_stats(steps_df.limit(0), 5).collect() == []


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(Path(word_tokenizer).read_bytes())


def test_corpus_token_counts_match_reference_tokenizer(spark, small_dir, count):
    expected = {
        (row.doc_id, len(row.text.encode()), count(row.text), count(row.text) > 1024)
        for row in queries.read_table(spark, small_dir).collect()
    }
    assert {
        row[:4] for row in queries.token_counts(spark, small_dir).collect()
    } == expected
