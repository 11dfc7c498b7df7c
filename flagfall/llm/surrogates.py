"""Pseudonymise personal data and secrets with realistic surrogate values.

Each entity maps to a single, unique surrogate across the corpus, regardless of how its mentions
are formatted. Surrogates preserve the entity's type, format and script, and names preserve gender.
Only built-in Spark functions are used.

The mapping is determined by the key. Anyone with the key can test guesses of the original values.
Its digest is visible in query plans, so treat the event logs as equally sensitive.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.llm import entities
from flagfall.llm.entities import GIVEN_NAME, GIVEN_NAMES, SURNAME, NamePools
from flagfall.llm.relations import (
    document_key,
    join_document_results,
    lookup_join,
    materialize,
)
from flagfall.llm.surrogate_formats import generate_surrogate, apply_mention_format

# After this many collisions, assume the format's value space is exhausted and widen it.
ATTEMPTS_BEFORE_WIDENING = 8
MAX_ATTEMPTS = 64

_ENTITY_KEYS = ["kind", "identity"]


def pseudonymise(
    docs: DataFrame,
    key: str,
    pools: NamePools = GIVEN_NAMES,
    kinds_into: str | None = None,
) -> DataFrame:
    """Replace every entity in the full ``text`` with a surrogate, keeping all rows and columns.

    Detects e-mail, street, IP and MAC addresses, phone, card, account and national id numbers,
    secrets, private keys, URL credentials, and names that start with a title or a given name from
    ``pools``. A detected name is replaced throughout its document. If set, ``kinds_into`` is the
    column to add or overwrite with the replaced entity kinds, in order of occurrence.

    Text that is null, empty or has no entities is unchanged. Duplicate rows are preserved, and
    ``doc_id`` may be null or non-unique. Empty input produces empty output.
    """
    mentions = materialize(find_mentions(docs, pools))
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEYS).distinct(), key, pools
    )
    replacement = apply_mention_format(
        *map(F.col, ("surrogate", "kind", "lead", "body", "tail"))
    )
    # Duplicate rows share a document key, so use collect_set to deduplicate their mentions.
    sorted_mentions = F.sort_array(
        F.collect_set(F.struct("place", "kind", replacement.alias("text")))
    )
    doc_results = (
        lookup_join(mentions, surrogates, _ENTITY_KEYS, "document")
        .groupBy("document")
        .agg(
            F.flatten(F.collect_set("names")).alias("names"),
            sorted_mentions.alias("mentions"),
        )
    )

    joined, result_col = join_document_results(
        docs, document_key(), materialize(doc_results)
    )
    result = F.col(result_col)
    segments = F.split("text", entities.mention_pattern(result["names"]))
    interleaved = F.zip_with(
        segments, result["mentions"]["text"], lambda a, b: F.concat_ws("", a, b)
    )
    updates = {
        "text": F.when(result.isNull(), F.col("text")).otherwise(
            F.array_join(interleaved, "")
        )
    }
    if kinds_into:
        updates[kinds_into] = F.coalesce(result["mentions"]["kind"], F.array())
    return joined.withColumns(updates).drop(result_col)


def find_mentions(docs: DataFrame, pools: NamePools = GIVEN_NAMES) -> DataFrame:
    """Return one row per mention with its ``document``, ``place``, ``kind`` and ``identity``.

    ``place`` is the mention's index within the document, and its text is split into ``lead``,
    ``body`` and ``tail``. ``names`` is populated only on each document's first mention.
    """
    names = entities.extract_names(F.col("text"), pools)
    docs_with_names = docs.select(
        document_key().alias("document"), "text", names.alias("names")
    )
    matches = F.regexp_extract_all("text", entities.mention_pattern(F.col("names")), 0)
    mention, kind = F.col("mention"), F.col("kind")
    return (
        docs_with_names.select(
            "document", "names", F.posexplode(matches).alias("place", "mention")
        )
        .withColumn("names", F.when(F.col("place") == 0, F.col("names")))
        .withColumn("kind", entities.classify_mention(mention, pools))
        .withColumns(entities.split_mention(mention, kind))
        .withColumn("identity", entities.normalize_identity(F.col("body"), kind))
        .drop("mention")
    )


def assign_surrogates(
    entities_df: DataFrame, key: str, pools: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``identity``.

    Candidates are generated from a keyed hash. An entity is retried if its candidate matches a real
    entity in the corpus, is already assigned, or collides with that of an entity that sorts first.
    Given-name pools are too small for this, so those are permuted within each script and gender.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    digest = hashlib.sha256(key.encode()).hexdigest()
    given_names = _rotated_given_names(entities_df.sparkSession, key, pools)
    pending = materialize(entities_df.filter(F.col("kind") != GIVEN_NAME.name))
    reserved = [
        pending.select("kind", F.col("identity").alias("surrogate")),
        given_names.select(F.lit(SURNAME.name).alias("kind"), "surrogate"),
    ]
    assigned = [given_names]
    for attempt in count():
        seed = F.sha2(
            F.concat_ws("\0", F.lit(digest), F.lit(str(attempt)), *_ENTITY_KEYS), 256
        )
        extra_length = max(attempt + 1 - ATTEMPTS_BEFORE_WIDENING, 0)
        surrogate = generate_surrogate(
            F.col("kind"), F.col("identity"), seed, extra_length
        )
        candidates = materialize(pending.withColumn("surrogate", surrogate))
        resolved = _resolve_collisions(candidates, reduce(DataFrame.union, reserved))
        assigned.append(resolved.filter("granted").select(*_ENTITY_KEYS, "surrogate"))
        reserved.append(assigned[-1].select("kind", "surrogate"))
        pending = resolved.filter("NOT granted").select(*_ENTITY_KEYS)
        if pending.count() == 0:
            return reduce(DataFrame.unionByName, assigned)
        if attempt + 1 == MAX_ATTEMPTS:
            raise RuntimeError("Some entities have no free value left to draw")


def _resolve_collisions(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    """For each unreserved surrogate, mark the candidate with the lowest identity as ``granted``."""
    join_keys = ["kind", "surrogate"]
    blocked = (
        reserved.join(candidates, join_keys, "left_semi")
        .distinct()
        .withColumn("blocked", F.lit(True))
    )
    is_first = F.col("identity") == F.min("identity").over(
        Window.partitionBy(*join_keys)
    )
    joined = candidates.join(blocked, join_keys, "left")
    return materialize(
        joined.withColumn("granted", is_first & F.col("blocked").isNull()).drop(
            "blocked"
        )
    )


def _rotated_given_names(spark: SparkSession, key: str, pools: NamePools) -> DataFrame:
    """Map each name to the next in its pool, in keyed-hash order, so that none maps to itself."""
    originals, surrogates = [], []
    for pool in pools.values():
        shuffled_names = sorted(
            (name.lower() for name in pool),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        originals += shuffled_names
        surrogates += shuffled_names[1:] + shuffled_names[:1]
    columns = [[GIVEN_NAME.name] * len(originals), originals, surrogates]
    schema = pa.schema([(name, pa.string()) for name in (*_ENTITY_KEYS, "surrogate")])
    return spark.createDataFrame(pa.table(columns, schema=schema))
