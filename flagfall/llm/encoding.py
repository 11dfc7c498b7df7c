"""Tokenization with the ``tokenizers`` library, cached per distinct word.

Token ids are serialized as ``token_bytes``: little-endian unsigned 32-bit integers in one binary
value, which ``numpy.frombuffer(value, "<u4")`` reads without a copy.
"""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flagfall.llm.batches import WordCache, cut, flatten_binary, iter_slices

TOKEN_ID = np.dtype("<u4")
ENCODING_SLICE_BYTES = 4 * 2**20

_PROBE_TEXTS = (
    "It's one, two.\nThree!?\n\n  four;\n five 6.5:\tsix  \n",
    " a b\nc. d,e 'll  é 中 文",
)


def encode_documents(
    batches: Iterable[pa.RecordBatch], definition: bytes, eos_id: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each row's ``doc_id`` and ``token_bytes``, with ``eos_id`` appended to the tokens."""
    encoder = _get_encoder(definition)
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()
    for batch in batches:
        for row_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
            encoded = encoder.encode(batch["text"][row_slice]).to_pylist()
            for doc_id, token_bytes in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                yield doc_id, token_bytes + eos_bytes


class WordEncoder:
    """Tokenizer wrapper that caches token ids per word while matching whole-text encoding.

    Texts are split at boundaries that word-level pre-tokenizers already use. If splitting changes
    the encoding of the probe texts, the encoder falls back to whole texts. No special tokens are
    added, but any that appear literally in a text are encoded as their ids.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._ask_library)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [
            text.encode()
            for text in (*_PROBE_TEXTS, *(f"a {t.content} b" for t in added_tokens))
        ]
        encoded_by_word = self._encode_words(pa.array(probes)).to_pylist()
        self._by_word = encoded_by_word == self._ask_library(probes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as ``token_bytes``."""
        if self._by_word:
            return self._encode_words(texts)
        return pa.array(
            self._ask_library(texts.cast(pa.binary()).to_pylist()), pa.large_binary()
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        text_offsets, data = flatten_binary(texts)
        word_offsets = _word_bounds(data, text_offsets)
        id_offsets, ids = flatten_binary(self._memo(cut(data, word_offsets)))
        return cut(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _ask_library(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, whitespace starts, and periods or commas after a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    after_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary[whitespace[~after_space]] = True

    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev1 = data.take(punctuation - 1, mode="clip")
    is_boundary[punctuation[(prev1 >= ord("a")) & (prev1 <= ord("z"))]] = True
    return np.flatnonzero(is_boundary)
