"""Hashed character n-gram features, stored as a sparse matrix with one row per text."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.batches import (
    CharacterTable,
    decode_utf8,
    flatten_binary,
    concat_ranges,
)

LONGEST_NGRAM = 4
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS
# Counting uses dozens of bytes per character. At this slice size the working arrays fit in the CPU
# cache, and their memory is reused instead of being remapped for each slice.
NGRAM_SLICE_BYTES = 2**17

_BLANK = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_LETTER = CharacterTable(str.isalpha)
_FOLDED = CharacterTable(
    lambda c: ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _BLANK
)


class SparseRows(NamedTuple):
    """A CSR matrix. Row n spans ``bounds[n]`` to ``bounds[n + 1]`` and has at least one entry."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of every row with every row of a dense matrix."""
        products = (
            weight_row.take(self.features) * self.values for weight_row in weights
        )
        return np.column_stack(
            [np.add.reduceat(product, self.bounds[:-1]) for product in products]
        )


def count_ngrams(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return the hashed n-gram counts of each full text, and whether the text contains a letter.

    Letters are lowercased. Anything between or around words is collapsed to a single space.
    """
    code_points, offsets, has_letter = _normalize_texts(texts)
    lengths = np.diff(offsets)
    # Each key packs the row index into the high bits and the feature index into the low bits.
    row_keys = np.arange(len(texts) + 1) << FEATURE_BITS
    row_keys = row_keys.astype(np.min_scalar_type(row_keys[-1]))
    char_row_keys = np.repeat(row_keys[:-1], lengths)

    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = np.empty((LONGEST_NGRAM, len(code_points)), char_row_keys.dtype)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ code_points[shift:]) * _MULTIPLIER
        keys[shift, : len(hashes)] = char_row_keys[: len(hashes)] | (
            hashes >> (32 - FEATURE_BITS)
        )
        num_invalid = np.minimum(shift, lengths)
        keys[shift, concat_ranges(offsets[1:] - num_invalid, num_invalid)] = row_keys[
            -1
        ]

    keys = keys.ravel()
    keys.sort()
    # Drop the last run of equal keys: it is the sentinel for n-grams that run past the end of a text.
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    unique_keys = keys.take(run_starts[:-1])
    features = (unique_keys & (FEATURES - 1)).astype(np.intp)
    return (
        SparseRows(
            np.searchsorted(unique_keys, row_keys), features, np.diff(run_starts)
        ),
        has_letter,
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear (logarithmic) term frequency and L2-normalized rows."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf.take(counts.features)
    norms = np.sqrt(np.add.reduceat(values * values, counts.bounds[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, the text offsets into them, and whether each text has a letter."""
    byte_offsets, data = flatten_binary(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    char_offsets, code_points = decode_utf8(data)
    offsets = np.searchsorted(char_offsets, byte_offsets)
    has_letter = np.maximum.reduceat(_IS_LETTER[code_points], offsets[:-1]) > 0

    normalized = _FOLDED[code_points].view(np.uint32)
    is_space = normalized == _BLANK
    is_repeat = np.append(False, is_space[1:] & is_space[:-1])
    is_repeat[offsets[:-1]] = False
    return (
        normalized[~is_repeat],
        offsets - np.searchsorted(np.flatnonzero(is_repeat), offsets),
        has_letter,
    )
