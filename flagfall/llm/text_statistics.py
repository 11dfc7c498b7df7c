"""Spark expressions for per-document word, symbol and repetition counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.llm.relations import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for the full text. All fields are 0 for null text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs at
    least twice.
    """
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        )
        return F.struct(
            *(v.cast("long").alias(name) for name, v in zip(STATISTICS, values))
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, which avoids a quadratic search on long texts.
    """
    ngram_count = F.size(words) - (WINDOW_WORDS - 1)
    ngrams = F.transform(
        F.sequence(F.lit(0), ngram_count - 1),
        lambda start: F.struct(
            F.concat_ws(
                " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
            ).alias("words"),
            start.alias("at"),
        ),
    )

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        positions = [
            ngram["at"] + offset
            for ngram in (left, right)
            for offset in range(WINDOW_WORDS)
        ]
        return F.when(left["words"] == right["words"], F.array(*positions))

    def count_positions(sorted_ngrams: Column) -> Column:
        positions = F.zip_with(
            sorted_ngrams,
            F.slice(sorted_ngrams, 2, ngram_count),
            get_duplicate_positions,
        )
        return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))

    return let(F.sort_array(ngrams), count_positions)
