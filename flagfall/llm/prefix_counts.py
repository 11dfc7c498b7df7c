"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Truncating a text changes how its end is tokenised, so a prefix's token count cannot be derived from
the full text's tokens, and it can even decrease as the prefix grows. A single left-to-right dynamic
programming pass computes all counts. They are delta-encoded in ``count_steps`` as one signed byte
per character, so budget and truncation queries need neither the tokenizer nor re-encoding.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from flagfall.llm.batches import (
    CharacterTable,
    WordCache,
    decode_utf8,
    cut,
    flatten_binary,
    map_texts,
    concat_ranges,
)
from flagfall.llm.relations import unique_column_name
from flagfall.llm.shipping import broadcast_tokenizer

LETTER, NUMBER, SPACE, OTHER = range(4)
# Suffixes that the byte-level pre-tokenizer attaches to an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BUDGET_RESULT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_tokens", "fit_chars", "fit_tokens")]
)


def with_count_steps(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``count_steps`` for the full ``text``. Persist the column to reuse it in later queries.

    The sum of the first n steps equals the tokenizer's token count for the first n characters,
    with no special tokens added. Null text is treated as empty and has no steps. Rows are processed
    independently. Other columns are preserved, and an existing ``count_steps`` is replaced.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    steps = map_texts(
        "text",
        lambda texts: _get_counter(definition.value).steps(texts),
        "binary",
        2 * 2**20,
    )
    return docs.withColumn("count_steps", steps)


def with_budget_stats(df: DataFrame, budget: Column | int) -> DataFrame:
    """Compare each text against a token budget using its ``count_steps``.

    Adds or replaces ``n_tokens``, ``over_limit``, ``fit_chars`` and ``fit_tokens``. The last two
    measure the longest prefix within the budget. A null or negative budget is treated as 0.
    """

    @F.arrow_udf("n_tokens long, fit_chars long, fit_tokens long")
    def fit_budget(steps: pa.Array, budgets: pa.Array) -> pa.Array:
        results = []
        for counts, max_tokens in zip(_decode_count_steps(steps), budgets.to_pylist()):
            fit_chars = np.flatnonzero(counts <= max_tokens)[-1]
            results.append((counts[-1], fit_chars, counts[fit_chars]))
        return pa.array(results, _BUDGET_RESULT_TYPE)

    budget = F.greatest(F.lit(budget), F.lit(0))
    stats_col = unique_column_name(df, "answer")
    columns = {
        field.name: F.col(stats_col)[field.name] for field in _BUDGET_RESULT_TYPE
    }
    return (
        df.withColumn(stats_col, fit_budget("count_steps", budget))
        .withColumns({**columns, "over_limit": columns["n_tokens"] > budget})
        .drop(stats_col)
    )


def truncate(df: DataFrame, budget: Column | int) -> DataFrame:
    """Apply ``with_budget_stats`` and add ``fit_text``, the longest prefix within the budget."""
    return with_budget_stats(df, budget).withColumn(
        "fit_text", F.left("text", "fit_chars")
    )


def tokens_in_prefix(count_steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters.

    A null or negative ``n_chars`` is treated as 0. Values past the end count the full text.
    """

    @F.arrow_udf("long")
    def count_prefix(steps: pa.Array, lengths: pa.Array) -> pa.Array:
        pairs = zip(_decode_count_steps(steps), lengths.to_pylist())
        return pa.array(
            [counts[min(n, len(counts) - 1)] for counts, n in pairs], pa.int64()
        )

    return count_prefix(count_steps, F.greatest(F.lit(n_chars), F.lit(0)))


class PrefixCounter:
    """Computes token counts for all prefixes of a text, given a tokenizer definition."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        _require_plain_byte_level(spec)
        self._special = next((token["content"] for token in spec["added_tokens"]), None)

        # Rank tokens in creation order: the 256 bytes first, then one token per merge.
        ranks = {character: byte for byte, character in enumerate(_byte_alphabet())}
        self._lengths = [1] * 256
        self._right_parts = [-1] * 256
        self._merges_by_right = [{} for _ in range(256 + len(spec["model"]["merges"]))]
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    "Each token must arise from one merge of earlier tokens"
                )
            self._merges_by_right[ranks[right]][ranks[left]] = len(ranks)
            self._lengths.append(len(left + right))
            self._right_parts.append(ranks[right])
            ranks[left + right] = len(ranks)

        self._classes = CharacterTable(_character_class)
        self._memo = WordCache(lambda words: [self._word_steps(word) for word in words])

    def steps(self, texts: pa.Array) -> pa.Array:
        """Return the ``count_steps`` of each text."""
        sections = [self._sections(text) for text in texts.to_pylist()]
        flat = pa.array(
            [section for group in sections for section in group], pa.string()
        )
        steps = iter(self._section_steps(flat).to_pylist())
        return pa.array(
            [self._joined([next(steps) for _ in group]) for group in sections],
            pa.binary(),
        )

    def _word_steps(self, word: bytes) -> bytes:
        """Return the token count delta for each byte of a pre-tokenised word.

        Dropping the last token of an encoding gives the encoding of the shorter prefix, so
        ``counts[n] = counts[n - lengths[last_tokens[n]]] + 1``. The last token starts as the new
        byte. It merges with the symbol on its left if that merge ranks before the one that would
        otherwise consume the symbol. The candidate symbols are the previous last token and,
        recursively, its right parts.
        """
        lengths = self._lengths
        right_parts = self._right_parts
        sentinel_rank = len(self._lengths)
        last_tokens = [-1]
        counts = [0]
        steps = bytearray()
        for start, token in enumerate(word):
            while True:
                merges = self._merges_by_right[token]
                symbol = last_tokens[start]
                parent_rank = sentinel_rank
                left_token = -1
                while symbol >= 0:
                    if merges.get(symbol, sentinel_rank) < parent_rank:
                        left_token = symbol
                    symbol, parent_rank = right_parts[symbol], symbol
                if left_token < 0:
                    break
                token = merges[left_token]
                start = start - lengths[left_token]
            last_tokens.append(token)
            steps.append((counts[start] + 1 - counts[-1]) & 0xFF)
            counts.append(counts[start] + 1)
        if len(word) > 127 and np.abs(np.diff(counts)).max() > 127:
            raise OverflowError("A step of the token count does not fit a byte")
        return bytes(steps)

    def _section_steps(self, sections: pa.Array) -> pa.Array:
        offsets, data = flatten_binary(sections)
        bounds, code_points = decode_utf8(data)
        section_bounds = np.searchsorted(bounds, offsets)
        words = _WordBoundaries(code_points, self._classes[code_points], section_bounds)
        counts = self._running_counts(data, bounds[words.bounds])[bounds]

        # Contractions and whitespace runs split differently at the end of a prefix.
        # Correct contractions first, since they depend on the full text's whitespace split.
        counts[words.long_contractions + 2] = counts[words.long_contractions] + 2
        starts, ends = words.split_spaces
        lengths = bounds[ends] - bounds[starts]
        run_bounds = np.append(0, np.cumsum(lengths))
        run_counts = self._running_counts(
            data[concat_ranges(bounds[starts], lengths)], run_bounds
        )
        counts[ends] = counts[starts] + np.diff(run_counts[run_bounds])

        return cut(pa.array(np.diff(counts)).cast(pa.int8()).to_numpy(), section_bounds)

    def _running_counts(self, data: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(data) + 1, np.int32)
        if len(data):
            _, steps = flatten_binary(self._memo(cut(data, word_bounds)))
            np.cumsum(steps.view(np.int8), dtype=np.int32, out=counts[1:])
        return counts

    def _sections(self, text: str) -> list[str]:
        """Split on the special token, leaving all but its last character in the prior section."""
        if self._special is None:
            return [text]
        *terminated, remainder = text.split(self._special)
        return [*(section + self._special[:-1] for section in terminated), remainder]

    def _joined(self, sections: list[bytes]) -> bytes:
        """Concatenate section steps, inserting one for each special token's last character.

        The inserted step cancels those of the token's other characters and adds one token.
        """
        parts = []
        for steps in sections[:-1]:
            partial_steps = np.frombuffer(steps, np.int8)[
                len(steps) + 1 - len(self._special) :
            ]
            parts += [steps, (1 - int(partial_steps.sum())).to_bytes(signed=True)]
        return b"".join([*parts, sections[-1]])


class _WordBoundaries:
    """Vectorised computation of the byte-level pre-tokenizer's word boundaries."""

    def __init__(
        self, code_points: np.ndarray, classes: np.ndarray, text_bounds: np.ndarray
    ):
        is_text_bound = np.zeros(len(classes) + 1, bool)
        is_text_bound[text_bounds] = True
        is_word_bound = is_text_bound.copy()
        is_word_bound[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, it joins the word.
        runs = np.flatnonzero(is_word_bound)
        before_word = (classes[runs[:-1]] == SPACE) & ~is_text_bound[runs[1:]]
        starts = runs[:-1][before_word]
        ends = runs[1:][before_word]
        is_word_bound[ends - 1] = True
        is_word_bound[ends[code_points[ends - 1] == ord(" ")]] = False
        self.split_spaces = starts[ends - starts > 1], ends[ends - starts > 1]

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_bound[:-1])
        long_starts = []
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_bound[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_word_bound[positions + 1], is_word_bound[positions + 1 + len(suffix)] = (
                False,
                True,
            )
            if len(suffix) > 1:
                long_starts.append(positions)
        self.long_contractions = np.concatenate(long_starts)
        self.bounds = np.flatnonzero(is_word_bound)


def _decode_count_steps(steps: pa.Array) -> Iterator[np.ndarray]:
    for value in steps:
        yield np.append(0, np.cumsum(np.frombuffer(value.as_py() or b"", np.int8)))


def _character_class(character: str) -> int:
    """Classify a character with the pre-tokenizer, whose Unicode version may not match Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SPACE, "\t")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return OTHER


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
        or len(added_tokens) > 1
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Prefix counts need plain byte-level BPE with at most one special token"
        )


@lru_cache(maxsize=1)
def _get_counter(definition: bytes) -> PrefixCounter:
    return PrefixCounter(definition)
