"""Utilities for vectorized processing of Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.shipping import ship_package

SLICE_BYTES = 2**20
SLICE_ROWS = 4096


def clean_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger text gets its own slice."""
    offsets, _ = flatten_binary(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to slices of ``clean_text(text)`` using an Arrow UDF."""
    ship_package(SparkSession.active())

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, max_bytes):
                yield function(texts[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return map_batches.asNondeterministic()(clean_text(text))


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and code points of the characters in a UTF-8 buffer."""
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return offsets, np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class CharacterTable:
    """Lazily populated lookup table from code points to non-negative integers."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._numbers = np.full(0x110000, -1, np.int32)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._numbers.take(code_points)
        missing = np.unique(code_points[values < 0])
        if not len(missing):
            return values
        self._numbers[missing] = [
            self._rule(chr(code_point)) for code_point in missing.tolist()
        ]
        return self._numbers.take(code_points)


class WordCache:
    """Memoize an expensive bytes-to-bytes function per distinct word.

    The cache stops growing at ``max_bytes``. Frequent words appear early, so they are cached by
    then; later cache misses are still computed but not stored.
    """

    WORDS_PER_CALL = 2048

    def __init__(
        self,
        function: Callable[[list[bytes]], Sequence[bytes]],
        max_bytes: int = 32 * 2**20,
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._words = self._results = pa.array([], pa.large_binary())

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        hits = pc.index_in(self._words, encoded.dictionary)
        positions = np.full(len(encoded.dictionary), -1)
        positions[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(positions < 0)
        positions[missing] = len(self._words) + np.arange(len(missing))

        new_words = encoded.dictionary.take(missing)
        new_results = [
            pa.array(
                self._function(new_words.slice(i, self.WORDS_PER_CALL).to_pylist()),
                pa.large_binary(),
            )
            for i in range(0, len(new_words), self.WORDS_PER_CALL)
        ]
        results = pa.concat_arrays([self._results, *new_results])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(positions).take(encoded.indices)
