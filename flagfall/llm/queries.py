"""Queries that run the corpus operators on a dataset's tables with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import (
    language_id,
    line_frequency,
    merge_dropout,
    packing,
    permutation_index,
    prefix_counts,
    quotations,
    simhash,
    surrogates,
    token_records,
)
from flagfall.llm.shipping import tokenizer_path
from flagfall.session import new_scratch_path
from flagfall.sources.dataset import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
PAD_ID = 0
TOKEN_BUDGET = 1024
NUM_NEIGHBOURS = 20

SURROGATE_KEY_SETTING = "spark.flagfall.surrogate.secret"
DEMO_SURROGATE_KEY = "public key for trial runs"

logger = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full table from the dataset."""
    return spark.read.parquet(table_path(data_dir, name))


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or warn and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "Set %s before sharing pseudonymised text", SURROGATE_KEY_SETTING
        )
    return key or DEMO_SURROGATE_KEY


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids with BPE dropout and check the round trip."""
    model_path = tokenizer_path(PIECE_TOKENIZER)
    encoded_df = merge_dropout.encode(read_table(spark, data_dir), model_path)
    return merge_dropout.decode(encoded_df, model_path, into="decoded").select(
        "doc_id",
        "token_ids",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, token count and truncation point for the token budget."""
    docs = read_table(spark, data_dir)
    steps_df = prefix_counts.with_count_steps(
        docs, tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "count_steps",
    )
    return prefix_counts.with_budget_stats(steps_df, TOKEN_BUDGET).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    docs = read_table(spark, data_dir)
    return piece_digests(
        packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packed and padded token id sequences, ready for training."""
    docs = read_table(spark, data_dir)
    pieces = packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    return packing.assemble_sequences(pieces, PAD_ID)


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position, a checksum of its token ids, and any ``extra_cols``."""
    checksum = F.crc32("token_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols
    )


def reply_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chat transcripts in reply order, with quoted text removed."""
    threaded_df = quotations.thread_messages(
        read_table(spark, data_dir, "conversations")
    )
    return quotations.format_conversations(threaded_df)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the entity types that were replaced."""
    docs = read_table(spark, data_dir)
    return surrogates.pseudonymise(
        docs, surrogate_key(spark), kinds_into="kinds"
    ).select(
        "doc_id", "text", F.size("kinds").cast("long").alias("n_replaced"), "kinds"
    )


def write_token_records(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write all documents as record files, with their offset indexes and a manifest."""
    docs = read_table(spark, data_dir)
    token_records.write_records(docs, folder, tokenizer_path(BYTE_TOKENIZER), END_ID)


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read them back and summarise each record."""
    folder = new_scratch_path(spark)
    write_token_records(spark, data_dir, folder)
    return token_records.read_records(spark, folder).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("token_bytes").alias("ids_crc32"),
        "record",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth vector id."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(vectors)
    return permutation_index.search(
        index, _sample_query_vectors(vectors), NUM_NEIGHBOURS
    )


def neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of each ``nearest_vectors`` query against its exact neighbours."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(vectors)
    return permutation_index.measure_recall(
        index, _sample_query_vectors(vectors), NUM_NEIGHBOURS
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    predictions = language_id.predict_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result after removing per-host boilerplate."""
    return line_frequency.evaluate_documents(read_table(spark, data_dir))


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % 20 == 0)
