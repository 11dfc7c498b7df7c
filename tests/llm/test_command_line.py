"""Tests for the corpus operator CLI."""

from flagfall.llm.__main__ import main
from flagfall.llm.token_records import read_records


def test_operator_writes_result_as_parquet(spark, small_dir, tmp_path):
    main(["token-counts", "--input", small_dir, "--output", str(tmp_path / "counts")])
    assert (
        spark.read.parquet(str(tmp_path / "counts")).filter("n_tokens > 0").count()
        == 200
    )


def test_writes_token_records_to_output_dir(spark, small_dir, tmp_path):
    main(
        [
            "write-token-records",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "records"),
        ]
    )
    assert read_records(spark, str(tmp_path / "records")).count() == 200


def test_training_sequences_include_every_document(spark, small_dir, tmp_path):
    main(
        [
            "training-sequences",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "sequences"),
        ]
    )
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences_df.selectExpr("explode(doc_ids)").distinct().count() == 200
