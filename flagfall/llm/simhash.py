"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (no false negatives)."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.batches import map_texts
from flagfall.llm.components import connected_components
from flagfall.llm.covering import BUCKET_ROWS, link_fingerprints
from flagfall.llm.relations import (
    document_key,
    lookup_join,
    materialize,
    unique_column_name,
)

HASH_SEED = 42
SHINGLES_PER_COUNT = 2**15


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Parameters for near-duplicate detection."""

    shingle_words: int = 4
    max_differing_bits: int = 4
    # Limits the work per task without affecting the result.
    bucket_rows: int = BUCKET_ROWS


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Clustering is transitive. Null, empty and blank texts have fingerprint 0 and are clustered like
    any other. Duplicate rows are preserved. ``component_id`` is null only if every ``doc_id`` in
    the cluster is null. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_clusters(docs, config).select(
        "document.doc_id",
        "fingerprint",
        F.col("leader.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, preserving all columns.

    Ties on ``doc_id`` are broken by text hash, and exact duplicates are reduced to one row.
    """
    join_key = unique_column_name(docs, "document")
    representatives = _assign_clusters(docs, config).filter(
        F.col("document") == F.col("leader.document")
    )
    keys_df = (
        representatives.select(F.col("document").alias(join_key))
        .distinct()
        .hint("merge")
    )
    # Without the cast, the join would partition on a coerced key and shuffle the texts twice.
    keyed_docs = docs.withColumn(
        join_key, document_key().cast(keys_df.schema[join_key].dataType)
    )
    return keyed_docs.join(keys_df, join_key).dropDuplicates([join_key]).drop(join_key)


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the SimHash of each full text as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([simhash(data, shingle_words) for data in encoded], pa.int64())

    return map_texts(text, hash_texts, "long")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    once per occurrence. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and cluster representative (``leader``)."""
    fingerprint_col = fingerprint("text", config.shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(document_key().alias("document"), fingerprint_col)
    )

    # Deduplicate by fingerprint so that the search processes each one only once.
    precedence = F.struct(
        F.col("document.doc_id").isNull().alias("unnamed"), "document"
    )
    deduped_df = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(precedence).alias("leader"))
    )
    edges = link_fingerprints(deduped_df, config.max_differing_bits, config.bucket_rows)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    nodes = deduped_df.join(roots, "fingerprint", "left")
    nodes = materialize(nodes.withColumn("root", F.coalesce("root", "fingerprint")))
    representatives = materialize(
        nodes.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    clusters = materialize(
        lookup_join(
            nodes.drop("leader"), representatives, ["root"], "fingerprint"
        ).drop("root")
    )
    return lookup_join(hashed_docs, clusters, ["fingerprint"], "document")
