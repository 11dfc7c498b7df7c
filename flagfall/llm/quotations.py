"""Reconstruct chat conversations from email or forum messages that quote each other.

A quote identifies the message being replied to. Quotes are matched to earlier messages sentence by
sentence, using a hash of their letters and digits, so they still match after being re-wrapped or
truncated. The quotes are then stripped and the messages are arranged in reply order.

Messages have a ``conv_id`` (the thread, list or forum within which quotes are matched), a ``turn``
for ordering, a ``role`` and a ``text``. No stage needs an entire ``conv_id`` in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.relations import let, lookup_join, materialize

QUOTE_MARKS = r"^[> \t]*"
# Attribution line that mail clients insert before a quote, in English, German, French and Spanish.
ATTRIBUTION = r"(?iu)(?:wrote|writes|schrieb.{0,200}|a écrit|escribió) ?:\s*$"
SENTENCE_BREAK = r"(?<=[.!?])\s|[。！？]|\n[ \t\r]*\n"
# Sentinel quote level that links a message to the previous one when no real quote matches.
UNQUOTED_LEVEL = 2**31 - 1

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def thread_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and compute its position in the reply tree.

    A message's parent is the one it quotes at the shallowest matching level. Ties are broken by
    most quoted characters, then by recency. If no quote matches, the parent is the previous
    message. The first reply continues its parent's ``branch``, and other replies start new ones.

    Returns ``conv_id``, ``turn``, ``role``, ``text``, ``copies``, ``quote_level`` (null if no quote
    matched), ``depth``, and the keys of the ``message``, its ``parent`` and its ``branch``.

    Rows are deduplicated on all four input columns. A null ``turn`` sorts first, and a hash breaks
    ties within a turn. Rows with a null ``conv_id`` form one conversation. Text without quotes,
    including null or empty text, is unchanged. Other columns are ignored, and empty input gives
    empty output.
    """
    texts = messages.select(
        _message_key(), "role", _strip_quotes(F.col("text")).alias("text")
    )
    deduped_df = texts.groupBy("message").agg(
        F.first("role").alias("role"),
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
    )
    return deduped_df.join(
        _with_depth_and_branch(_select_parents(link_quotes(messages))), "message"
    ).select(
        "message.conv_id",
        "message.turn",
        *(
            "role",
            "text",
            "copies",
            "quote_level",
            "depth",
            "message",
            "parent",
            "branch",
        ),
    )


def format_conversations(
    threaded_df: DataFrame, messages_per_part: int = 64
) -> DataFrame:
    """Format each branch from ``thread_messages`` as a ChatML transcript in reply order.

    Long branches are split into parts, numbered in ascending order, to bound the row size.
    Returns ``conv_id``, ``branch_turn``, ``part``, ``answers_turn`` (the turn of the first message's
    parent), ``n_messages``, ``n_linked`` (messages linked by a quote), ``messages``, and the ChatML
    ``text``. A null role is rendered as ``unknown`` and a null text as empty. ChatML markers inside
    a message have their underscore replaced with a space to prevent injection of forged turns.
    """

    def render(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit("unknown"))
        content = F.concat_ws("", role, F.lit("\n"), message["text"])
        sanitised = F.replace(content, F.lit("<|im_"), F.lit("<|im "))
        return F.concat(F.lit("<|im_start|>"), sanitised, F.lit("<|im_end|>\n"))

    message = F.struct(
        "depth", "turn", F.col("parent.turn").alias("answers_turn"), "role", "text"
    )
    return (
        threaded_df.groupBy(
            "branch", F.floor(F.col("depth") / messages_per_part).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(message)).alias("messages"),
            F.count("quote_level").alias("n_linked"),
        )
        .select(
            "branch.conv_id",
            F.col("branch.turn").alias("branch_turn"),
            "part",
            F.col("messages")[0]["answers_turn"].alias("answers_turn"),
            F.size("messages").cast("long").alias("n_messages"),
            "n_linked",
            "messages",
            F.array_join(F.transform("messages", render), "").alias("text"),
        )
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Count the quoted ``characters`` per ``message``, quote ``level`` and ``original`` message.

    This is an as-of join: a quoted sentence matches the latest earlier message that wrote it, so
    even a very common sentence does not fan out. ``original`` is null if no earlier message
    matches. At ``UNQUOTED_LEVEL`` it is the previous message.

    Messages are range-partitioned evenly, regardless of conversation, and sentences are matched
    within each partition. Only conversations that span a boundary are also matched across them.
    """
    parsed_df = messages.select(
        _message_key(), _extract_sentences(F.col("text")).alias("sentences")
    )
    deduped_df = parsed_df.dropDuplicates(["message"]).repartitionByRange("message")
    partitioned_df = materialize(deduped_df.withColumn("range", F.spark_partition_id()))
    sentences = _explode_sentences(
        partitioned_df.unionByName(
            _last_writers_before_range(partitioned_df)
        ).repartition("range")
    )
    # Sort a message's quotes before its own sentences so that it cannot match itself.
    window = Window.partitionBy("hash", "conv_id", "range").orderBy(
        "message", F.desc("level")
    )
    original = F.last("writer", ignorenulls=True).over(
        window.rowsBetween(*_PRECEDING_ROWS)
    )
    quotes = sentences.withColumn("original", original).filter(F.col("level") > 0)
    links = quotes.groupBy("range", "message", "level", "original")
    return links.agg(F.sum("characters").alias("characters")).drop("range")


def _explode_sentences(partitioned_df: DataFrame) -> DataFrame:
    sentences = partitioned_df.select(
        "range", "message", "message.conv_id", F.inline("sentences")
    )
    return sentences.withColumn("writer", F.when(F.col("level") == 0, F.col("message")))


def _last_writers_before_range(partitioned_df: DataFrame) -> DataFrame:
    """For each sentence in a range, find the last message in an earlier range to write it, if any."""
    # One row per range partition.
    range_bounds = partitioned_df.groupBy("range").agg(
        F.min("message").alias("first"), F.max("message").alias("last")
    )
    boundary_df = partitioned_df.join(F.broadcast(range_bounds), "range").filter(
        "message.conv_id <=> first.conv_id OR message.conv_id <=> last.conv_id"
    )
    sentence_groups = _explode_sentences(boundary_df).groupBy(
        "hash", "conv_id", "range"
    )
    latest_writers = sentence_groups.agg(F.max("writer").alias("writer"))
    window = (
        Window.partitionBy("hash", "conv_id")
        .orderBy("range")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return latest_writers.select(
        "range",
        F.max("writer").over(window).alias("message"),
        F.array(_sentence_struct(F.lit(0), F.col("hash"), F.lit(0))).alias("sentences"),
    ).filter(F.col("message").isNotNull())


def _message_key() -> Column:
    """Build a message key that sorts by conversation and turn."""
    content_hash = F.xxhash64(
        F.col("role").isNull(), "role", F.col("text").isNull(), "text"
    )
    return F.struct("conv_id", "turn", content_hash.alias("content_hash")).alias(
        "message"
    )


def _parse_lines(text: Column) -> Column:
    """Return each ``line`` with its quote ``level``, dropping attributions of deeper quotes."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, QUOTE_MARKS, 0), F.lit(">"))
        return F.struct(level.alias("level"), line.alias("line"))

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            skip_next = next_line["line"].rlike(r"^[>\s]*$") & (
                next_line["level"] <= line["level"]
            )
            quoted = F.when(skip_next, F.get(lines, index + 2)).otherwise(next_line)
            return F.coalesce(quoted["level"] > line["level"], F.lit(False)) & line[
                "line"
            ].rlike(ATTRIBUTION)

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    return let(F.transform(F.split(text, "\n"), parse_line), drop_attributions)


def _extract_passages(text: Column) -> Column:
    """Return one ``passage`` per quote ``level``, with lines from other levels blanked out."""

    def group_by_level(lines: Column) -> Column:
        def build_passage(level: Column) -> Column:
            level_lines = F.transform(
                lines, lambda line: F.when(line["level"] == level, line["line"])
            )
            stripped = F.regexp_replace(
                F.array_join(level_lines, "\n", ""), f"(?md){QUOTE_MARKS}", ""
            )
            return F.struct(level.alias("level"), stripped.alias("passage"))

        return F.transform(F.array_distinct(lines["level"]), build_passage)

    return let(_parse_lines(text), group_by_level)


def _extract_sentences(text: Column) -> Column:
    """Return the distinct sentences at each quote level, hashed on their letters and digits."""

    def hash_sentences(passage: Column) -> Column:
        normalised = F.transform(
            F.split(F.lower(passage["passage"]), SENTENCE_BREAK),
            lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{M}\p{N}]+", ""),
        )
        return F.transform(
            F.array_except(normalised, F.lit([""])),
            lambda sentence: _sentence_struct(
                passage["level"], F.xxhash64(sentence), F.length(sentence)
            ),
        )

    # Every message both writes and quotes a sentinel sentence, linking it to the previous message.
    null_hash = F.lit(None).cast("long")
    sentinels = [
        _sentence_struct(F.lit(level), null_hash, F.lit(0))
        for level in (0, UNQUOTED_LEVEL)
    ]
    sentences = F.flatten(
        F.transform(_extract_passages(F.coalesce(text, F.lit(""))), hash_sentences)
    )
    return F.concat(sentences, F.array(*sentinels))


def _sentence_struct(level: Column, digest: Column, n_chars: Column) -> Column:
    return F.struct(
        level.alias("level"), digest.alias("hash"), n_chars.alias("characters")
    )


def _strip_quotes(text: Column) -> Column:
    unquoted_lines = F.filter(_parse_lines(text), lambda line: line["level"] == 0)[
        "line"
    ]
    stripped = F.btrim(F.array_join(unquoted_lines, "\n"), F.lit("\r\n"))
    return F.when(text.rlike(r"(?md)^[ \t]*>"), stripped).otherwise(text)


def _select_parents(links: DataFrame) -> DataFrame:
    priority = F.struct((-F.col("level")).alias("nearness"), "characters", "original")
    best_match = F.max(F.when(F.col("original").isNotNull(), priority))
    return materialize(
        links.groupBy("message").agg(
            best_match["original"].alias("parent"),
            F.nullif(-best_match["nearness"], F.lit(UNQUOTED_LEVEL)).alias(
                "quote_level"
            ),
        )
    )


def _with_depth_and_branch(parents: DataFrame) -> DataFrame:
    """Add ``depth`` and ``branch`` by pointer jumping, doubling the ancestor distance each pass."""
    replies = parents.filter(F.col("parent").isNotNull())
    first_replies = replies.groupBy("parent").agg(F.min("message").alias("message"))
    nodes = materialize(
        parents.join(
            first_replies.select("message", F.lit(True).alias("first")),
            "message",
            "left",
        )
        .withColumns(
            {
                "depth": F.col("parent").isNotNull().cast("long"),
                "branch": F.when(F.col("first").isNull(), F.col("message")),
                "ancestor": F.col("parent"),
            }
        )
        .drop("first")
    )
    while (pending_df := nodes.filter(F.col("ancestor").isNotNull())).count():
        ancestors = nodes.select(
            F.col("message").alias("ancestor"),
            F.struct("depth", "branch", "ancestor").alias("above"),
        )
        updated_df = lookup_join(
            pending_df, ancestors, ["ancestor"], "message"
        ).withColumns(
            {
                "depth": F.col("depth") + F.col("above.depth"),
                "branch": F.coalesce("branch", "above.branch"),
                "ancestor": F.col("above.ancestor"),
            }
        )
        resolved_df = nodes.filter(F.col("ancestor").isNull())
        nodes = materialize(resolved_df.unionByName(updated_df.drop("above")))
    return nodes.drop("ancestor")
