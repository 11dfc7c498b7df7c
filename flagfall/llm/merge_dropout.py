"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE keeps a priority queue of candidate merges and always applies the best one. BPE-dropout
(Provilkov et al., 2020) randomly skips candidates, so a model sees many segmentations of the same
word. Here each dropout decision is a hash of the seed, document, position and piece, which makes
the result deterministic across partitionings and task retries.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flagfall.llm.batches import (
    decode_utf8,
    clean_text,
    cut,
    flatten_binary,
    iter_slices,
)
from flagfall.llm.shipping import broadcast_tokenizer

SPACE_MARK = "▁"
NO_PIECE = -1
ABSORBED = -2
NO_CANDIDATE = np.iinfo(np.int64).max
POSITION_BITS = 32
# Runs of up to this many characters use vectorized merging; longer runs use a heap.
SHORT_RUN = 64

_MASK = 2**64 - 1
_POSITION_MASK = 2**POSITION_BITS - 1


def encode(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Use a different seed for each epoch.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 uses byte fallback,
    since it would otherwise decode as a space. Null text yields null and empty text yields an empty
    array. Rows with the same ``doc_id`` (including null) and text get the same ids. Other columns
    are preserved, but an existing ``token_ids`` column is replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = broadcast_tokenizer(docs.sparkSession, model_file)

    @F.arrow_udf("array<int>")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        vocab = _get_vocabulary(model.value)
        for texts, keys in batches:
            for row_slice in iter_slices(texts, 2**19):
                yield vocab.encode(
                    texts[row_slice],
                    keys[row_slice].to_numpy().view(np.uint64),
                    dropout,
                )

    key = F.xxhash64(F.lit(seed), "doc_id")
    ids = encode_batches.asNondeterministic()(clean_text("text"), key)
    return docs.withColumn("token_ids", F.when(F.col("text").isNotNull(), ids))


def decode(encoded: DataFrame, model_file: str, into: str = "text") -> DataFrame:
    """Decode ``token_ids`` to text in the column named by ``into``, replacing it if it exists.

    Null input yields null. Control ids decode to an empty string, out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = broadcast_tokenizer(encoded.sparkSession, model_file)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _get_vocabulary(model.value)
        for ids in batches:
            for start in range(0, len(ids), 256):
                yield vocab.decode(ids.slice(start, 256))

    text = F.make_valid_utf8(decode_batches("token_ids").cast("string"))
    return encoded.withColumn(into, F.when(F.col("token_ids").isNotNull(), text))


def is_dropped(key, position, piece_id, dropout: float):
    """Return whether to skip the merge into ``piece_id``. Accepts integers or uint64 arrays."""
    hashed = (key + ((position << 24) + piece_id) * 0x9E3779B97F4A7C15) & _MASK
    # SplitMix64 finalizer.
    hashed = ((hashed ^ (hashed >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
    hashed = ((hashed ^ (hashed >> 27)) * 0x94D049BB133111EB) & _MASK
    return (hashed >> 32) < int(dropout * 2**32)


class PieceVocabulary:
    """Vocabulary and merge table of a BPE model with byte fallback and no text normalization."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._size = processor.vocab_size()
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)]), "i4"
        )
        probe = " Ａﬁ  x\t"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if self._unknown in self._byte_ids or not preserves_text:
            raise ValueError("Lossless coding needs byte fallback and no normalisation")

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self._size)
            if not any(check(piece_id) for check in special_checks)
        }
        self._character_ids = np.full(0x110000, NO_PIECE, np.int32)
        piece_bytes = [b""] * self._size
        piece_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        for piece, piece_id in piece_to_id.items():
            piece_bytes[piece_id] = piece.encode()
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(self._size)]
        )
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        self.merges = {
            _pack_pair(piece_to_id[piece[:split]], piece_to_id[piece[split:]]): piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._pairs = pd.Index(list(self.merges), np.int64)
        self._merged = np.array([*self.merges.values(), NO_PIECE])
        bigrams = {
            _pack_pair(ord(left), ord(right))
            for piece in piece_to_id
            for left, right in pairwise(piece)
        }
        self._inner_pairs = pd.Index(list(bigrams), np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of adjacent symbols, or ``NO_PIECE``."""
        return self._merged[self._pairs.get_indexer(_pack_pair(left, right))]

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of token ids."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        offsets, data = flatten_binary(
            pc.if_else(pc.equal(prefixed, " "), "", prefixed)
        )
        char_offsets, code_points = decode_utf8(data)
        text_offsets = np.searchsorted(char_offsets, offsets)

        # No merge can cross a bigram that occurs in no piece, so split there into independent runs.
        is_boundary = np.ones(len(char_offsets), bool)
        bigrams = _pack_pair(code_points[:-1].astype(np.int64), code_points[1:])
        is_boundary[1:-1] = self._inner_pairs.get_indexer(bigrams) < 0
        is_boundary[text_offsets] = True

        symbols = self._character_ids[code_points].astype(np.int64)
        _MergeQueues(
            self, symbols, np.flatnonzero(is_boundary), text_offsets, keys, dropout
        ).work_off()

        byte_symbols = np.repeat(
            np.where(symbols == NO_PIECE, NO_PIECE, ABSORBED), np.diff(char_offsets)
        )
        byte_symbols[char_offsets[:-1]] = symbols
        starts = np.flatnonzero(byte_symbols != ABSORBED)
        ids = np.where(
            byte_symbols[starts] == NO_PIECE,
            self._byte_ids[data[starts]],
            byte_symbols[starts],
        )
        list_offsets = np.searchsorted(starts, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, ids.astype(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, removing the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        offsets, data = flatten_binary(self._spellings.take(ids))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = cut(data, offsets[np.append(0, ends)]).to_pylist()
        return pa.array([text.removeprefix(b" ") for text in decoded], pa.binary())


class _MergeQueues:
    """Per-run priority queues that merge ``symbols`` in place by rank, leftmost first on ties."""

    def __init__(self, vocab, symbols, run_offsets, text_offsets, keys, dropout):
        self._pieces = vocab
        self._symbols = symbols
        self._dropout = dropout
        self._starts = run_offsets[:-1]
        self._ends = run_offsets[1:]
        text_indices = np.searchsorted(text_offsets, self._starts, "right") - 1
        self._origins = text_offsets[text_indices]
        self._keys = keys[text_indices]

    def work_off(self) -> None:
        lengths = self._ends - self._starts
        self._in_step(np.flatnonzero((lengths > 1) & (lengths <= SHORT_RUN)))
        for run in np.flatnonzero(lengths > SHORT_RUN):
            self._by_heap(run)

    def _in_step(self, runs: np.ndarray) -> None:
        """Merge runs in vectorized steps, each popping the best candidate from every non-empty queue."""
        symbols, count = self._symbols, len(self._symbols)
        next_index = np.arange(1, count + 1)
        prev_index = np.arange(-1, count - 1)
        priorities = np.full(count + 1, NO_CANDIDATE)
        candidate_ids = np.empty(count, np.int64)

        def enqueue_merges(left: np.ndarray, right: np.ndarray) -> None:
            candidate_ids[left] = piece_ids = self._pieces.merge_of(
                symbols[left], symbols[right]
            )
            priority = (self._pieces.ranks[piece_ids] << POSITION_BITS) | left
            priorities[left] = np.where(piece_ids == NO_PIECE, NO_CANDIDATE, priority)

        enqueue_merges(np.arange(count - 1), np.arange(1, count))
        priorities[self._ends - 1] = NO_CANDIDATE
        while len(runs):
            spans = np.column_stack([self._starts[runs], self._ends[runs]]).ravel()
            top = np.minimum.reduceat(priorities, spans)[::2]
            runs, left = (
                runs[top != NO_CANDIDATE],
                top[top != NO_CANDIDATE] & _POSITION_MASK,
            )
            priorities[left] = NO_CANDIDATE
            positions, piece_ids = (left - self._origins[runs]).view(
                "u8"
            ), candidate_ids[left].view("u8")
            should_merge = ~is_dropped(
                self._keys[runs], positions, piece_ids, self._dropout
            )
            left, merging_runs = left[should_merge], runs[should_merge]

            right = next_index[left]
            symbols[left], symbols[right], priorities[right] = (
                candidate_ids[left],
                ABSORBED,
                NO_CANDIDATE,
            )
            next_index[left] = successors = next_index[right]
            has_next = successors < self._ends[merging_runs]
            prev_index[successors[has_next]] = left[has_next]
            enqueue_merges(left[has_next], successors[has_next])
            left = left[left > self._starts[merging_runs]]
            enqueue_merges(prev_index[left], left)

    def _by_heap(self, run: int) -> None:
        start = int(self._starts[run])
        end = int(self._ends[run])
        key = int(self._keys[run])
        first_position = start - int(self._origins[run])
        symbols = self._symbols[start:end].tolist()
        count = end - start
        next_index = list(range(1, count + 1))
        prev_index = list(range(-1, count))
        heap = []

        def lookup_merge(left: int) -> int:
            if left < 0 or next_index[left] == count:
                return NO_PIECE
            return self._pieces.merges.get(
                _pack_pair(symbols[left], symbols[next_index[left]]), NO_PIECE
            )

        def enqueue_merge(left: int) -> None:
            if (piece_id := lookup_merge(left)) != NO_PIECE:
                heapq.heappush(
                    heap, (int(self._pieces.ranks[piece_id]), left, piece_id)
                )

        for left in range(count):
            enqueue_merge(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            is_stale = lookup_merge(left) != piece_id
            if is_stale or is_dropped(
                key, first_position + left, piece_id, self._dropout
            ):
                continue
            right = next_index[left]
            symbols[left], symbols[right] = piece_id, ABSORBED
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            enqueue_merge(prev_index[left])
            enqueue_merge(left)
        self._symbols[start:end] = symbols


def _pack_pair(left, right):
    """Pack two ids or code points into one integer, which is negative if either input is."""
    return (left << 24) | right


@lru_cache(maxsize=1)
def _get_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)
