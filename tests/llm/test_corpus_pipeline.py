"""End-to-end tests for the corpus pipeline. All documents and their contents are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flagfall.llm.queries import SURROGATE_KEY_SETTING
from flagfall.llm.relations import materialize
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def test_each_stage_filters_or_transforms_expected_documents(spark, word_tokenizer):
    cyrillic_syllables = "да ко ми ло ру не"
    texts = [f"{generate_text(n, 80)}\nSubscribe now" for n in range(10)]
    texts += [generate_text(n, 80, cyrillic_syllables) for n in range(10, 20)]
    texts += [None, "too short", " ".join(map(str, range(90)))]
    texts += [
        generate_text(23, 2000),
        generate_text(23, 2000) + " more",
        f"{generate_text(25, 80)} kim@example.org",
    ]
    langs = [*["aa"] * 10, *["cc"] * 10, *[None] * 6]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, langs=langs), "kept", "score", "fingerprint"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    retained_ids, input_dtypes = [], docs.dtypes
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        retained_ids.append({row.doc_id for row in docs.collect()} - set(range(20)))
    assert retained_ids == [{22, 23, 24, 25}, {23, 24, 25}, {23, 25}, {23, 25}]

    cleaned_rows = docs.collect()
    assert len(cleaned_rows) == 22 and all(
        row.n_chars == len(row.text) for row in cleaned_rows
    )
    assert not any(
        "Subscribe" in row.text or "example.org" in row.text for row in cleaned_rows
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    pieces = sorted(pack(spark, docs, "").collect())
    packed_ids = np.frombuffer(
        b"".join(piece.token_bytes for piece in pieces), "<u4"
    ).tolist()
    encoded_docs = [tokenizer.encode(row.text).ids for row in sorted(cleaned_rows)]
    assert packed_ids == [token for ids in encoded_docs for token in (*ids, 2)]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_from_checkpoint_unless_surrogate_key_changes(
    spark, tmp_path, monkeypatch
):
    make_documents_df(spark, ["one", "two"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return (
            docs
            if stage_calls.count("second") > 1
            else docs.selectExpr("int(raise_error('stopped'))")
        )

    stages = [
        ("first", first_stage),
        ("second", second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "sequences")
    argv = ["--input", str(tmp_path), "--work", work_dir, "--output", output_dir]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert stage_calls == ["first", "second", "second"]
    assert [
        sorted(row.doc_ids) for row in spark.read.parquet(output_dir).collect()
    ] == [[0, 1]]

    spark.conf.set(SURROGATE_KEY_SETTING, "key of the test")
    try:
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), work_dir)
    finally:
        spark.conf.unset(SURROGATE_KEY_SETTING)
    assert stage_calls[3:] == ["first", "second"]
