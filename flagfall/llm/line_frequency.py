"""Quality filters that remove boilerplate lines repeated across a host's documents.

Menus, notices and footers appear as lines shared by many documents from the same host. These lines
are removed, and documents that are mostly boilerplate are rejected. Detection shuffles hashes
instead of text and uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.relations import (
    document_key,
    join_document_results,
    let,
    lookup_join,
    materialize,
)
from flagfall.llm.text_statistics import STATISTICS, WORD, text_statistics


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting boilerplate lines and rejecting low-quality documents."""

    # Remove a line that appears in more than this many of a host's documents, regardless of host size.
    max_documents: int = 5
    # Short lines repeat by chance, so allow them in this fraction of a host's documents, up to a cap.
    max_host_share: float = 0.005
    max_short_line_documents: int = 100
    # A short line must be within both limits, since some scripts have no spaces between words.
    short_line_words: int = 2
    short_line_chars: int = 20
    # Base rules, applied to the original text.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A document is depleted if line removal leaves it below this word count or percentage of words.
    min_words_left: int = 25
    min_percent_left: int = 30


def evaluate_documents(
    docs: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    host: Column | str = "source",
) -> DataFrame:
    """Evaluate the quality rules for each row without shuffling any text.

    Returns ``doc_id``, the ``text_statistics``, ``base_failed``, ``kept``, ``depleted``,
    ``n_removed_lines`` and ``n_removed_words``.

    Line comparison ignores case, spacing and numeric values. Blank lines are never removed.
    Document frequency counts distinct texts, since duplicates would otherwise flag each other's
    lines as boilerplate. Each duplicate still gets a result row. Rows with a null host are grouped
    as one host. Null and empty texts fail the base rules. Other columns are ignored, and empty
    input produces empty output.
    """
    return _compute_filter_results(docs, rules, host).select(
        "document.doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "depleted",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def remove_boilerplate(
    docs: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    host: Column | str = "source",
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, keeping all columns and removing frequent lines."""
    passed_docs = (
        _compute_filter_results(docs, rules, host)
        .filter("kept")
        .select("document", "removed_lines")
    )
    joined, result_col = join_document_results(
        docs, _host_document_key(host), passed_docs.dropDuplicates(["document"])
    )
    text = F.col("text")
    removed_lines = F.col(result_col)["removed_lines"]
    text = F.when(
        F.size(removed_lines) > 0, _remove_lines(text, removed_lines)
    ).otherwise(text)
    return (
        joined.filter(F.col(result_col).isNotNull())
        .withColumn("text", text)
        .drop(result_col)
    )


def _compute_filter_results(
    docs: DataFrame, rules: BoilerplateRules, host: Column | str
) -> DataFrame:
    doc_stats = materialize(
        docs.select(
            _host_document_key(host).alias("document"),
            text_statistics(F.col("text")).alias("statistics"),
            _hash_lines(F.col("text"), rules).alias("lines"),
        )
    )
    lines = doc_stats.select("document", "document.host", F.inline("lines"))
    frequent_lines = materialize(_find_frequent_lines(doc_stats, lines, rules))
    # Duplicate rows share a key, so use collect_set to count each removed line once.
    removals = (
        lookup_join(lines, frequent_lines, ["host", "line"], "document")
        .groupBy("document")
        .agg(F.collect_set(F.struct("number", "words")).alias("removed"))
    )
    word_count = F.col("n_words")
    zero = F.lit(0).cast("long")
    remaining_words = word_count - F.col("n_removed_words")
    return (
        doc_stats.select("document", "statistics.*")
        .join(removals, "document", "left")
        .withColumns(
            {
                "removed_lines": F.coalesce("removed.number", F.array()),
                "n_removed_words": F.coalesce(
                    F.aggregate("removed.words", zero, lambda acc, x: acc + x), zero
                ),
            }
        )
        .withColumns(
            {
                "base_failed": (word_count < rules.min_words)
                | (
                    100 * F.col("n_repeat_words")
                    > rules.max_repeat_percent * word_count
                ),
                "depleted": (
                    remaining_words < F.least(word_count, F.lit(rules.min_words_left))
                )
                | (100 * remaining_words < rules.min_percent_left * word_count),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
    )


def _host_document_key(host: Column | str) -> Column:
    return document_key(F.xxhash64(host).alias("host"))


def _hash_lines(text: Column, rules: BoilerplateRules) -> Column:
    """Return ``number``, hash (``line``), ``words`` and ``short`` for each line that contains a word."""

    def build_line_struct(words: Column, line_number: Column) -> Column:
        normalized = F.regexp_replace(F.lower(F.array_join(words, " ")), "[0-9]+", "0")
        line_hash = F.xxhash64(normalized).alias("line")
        word_count = F.size(words)
        is_short = (word_count <= rules.short_line_words) & (
            F.length(normalized) <= rules.short_line_chars
        )
        return F.struct(
            line_number.alias("number"),
            line_hash,
            word_count.alias("words"),
            is_short.alias("short"),
        )

    lines = F.split(text, "\n")
    words_per_line = F.transform(
        lines, lambda line: F.regexp_extract_all(line, F.lit(WORD), 0)
    )
    return F.filter(
        F.transform(words_per_line, build_line_struct), lambda line: line["words"] > 0
    )


def _find_frequent_lines(
    doc_stats: DataFrame, lines: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    """Find the lines whose document frequency within a host exceeds the thresholds.

    Spark counts distinct values in two stages, so a skewed host or line is spread by text hash.
    """
    distinct_text_count = F.count_distinct("document.text_hash")
    host_counts = materialize(
        doc_stats.groupBy("document.host").agg(
            distinct_text_count.alias("host_documents")
        )
    )
    line_counts = lines.groupBy("host", "line", "short").agg(
        distinct_text_count.alias("documents")
    )
    repeated_lines = materialize(
        line_counts.filter(F.col("documents") > rules.max_documents)
    )
    host_threshold = rules.max_host_share * F.col("host_documents")
    within_short_limit = F.col("documents") <= F.least(
        host_threshold, F.lit(rules.max_short_line_documents)
    )
    return (
        lookup_join(repeated_lines, host_counts, ["host"], "line")
        .filter(~(F.col("short") & within_short_limit))
        .select("host", "line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
