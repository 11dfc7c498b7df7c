"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, regardless of their names. The first stage drops null and empty
texts, and the third drops duplicate rows. All other columns are nullable, and empty input produces
empty output. See the operators in ``flagfall.llm`` for details.
"""

import argparse
import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import (
    language_id,
    line_frequency,
    packing,
    queries,
    simhash,
    surrogates,
)
from flagfall.llm.relations import materialize, load_or_compute
from flagfall.llm.shipping import tokenizer_path
from flagfall.session import build_session
from flagfall.sources.dataset import table_path
from flagfall.sources.locations import Location


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return _with_n_chars(line_frequency.remove_boilerplate(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the document labels and drop texts that match no language."""
    return language_id.filter_by_language_confidence(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values."""
    return _with_n_chars(surrogates.pseudonymise(docs, queries.surrogate_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its training sequence position and token IDs."""
    chunks = packing.pack_documents(
        docs, tokenizer_path(queries.WORD_TOKENIZER), queries.END_ID
    )
    return queries.piece_digests(chunks, "token_bytes")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but skip stages that are already checkpointed under ``work_dir``.

    Changing the input path, file count, total size or surrogate key invalidates the checkpoints.
    """
    source = Location(spark, table_path(sf_dir, "documents"))
    cache_key = repr((source.full_path, source.usage(), queries.surrogate_key(spark)))
    checkpoint_dir = (
        Location(spark, work_dir) / hashlib.sha256(cache_key.encode()).hexdigest()[:16]
    )
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_compute(
            checkpoint_dir / name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Build padded training sequences from a dataset's documents, resuming from any checkpoints."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True, help="the dataset folder")
    parser.add_argument(
        "--work", required=True, help="a shared folder for the stages' tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(arguments)
    chunks = run_with_checkpoints(build_session(), args.input, args.work)
    packing.assemble_sequences(chunks, queries.PAD_ID).write.parquet(args.output)


def _with_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
