"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task streams its documents through a fixed number of open windows (bins), so the corpus is
neither shuffled nor sorted. Only windows that are still open at the end of a task are shuffled.
They are tree-merged with bounded fan-in, using the same algorithm.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.batches import clean_text
from flagfall.llm.encoding import TOKEN_ID, encode_documents
from flagfall.llm.relations import materialize
from flagfall.llm.shipping import broadcast_tokenizer

PLACEMENT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
WINDOWS_PER_BATCH = 256

# Leftover windows store their token ids in a separate column, so merge passes can prune the rest.
_PASS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*PLACEMENT_COLUMNS, "merge_group")),
        ("token_bytes", pa.binary()),
        ("leftover_bytes", pa.binary()),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, padding and resource limits for packing."""

    capacity: int = 4096
    open_windows: int = 64
    # If a window must close with more free space than this, split a document to fill it.
    max_padding: int = 16
    # Number of tasks whose leftover windows are combined in one merge task.
    fan_in: int = 4

    def __post_init__(self):
        if (
            min(self.capacity, self.open_windows, self.max_padding + 1, self.fan_in - 1)
            < 1
        ):
            raise ValueError(f"Cannot pack with {self}")


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` token ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass(eq=False)
class PackingWindow:
    """A bin that accumulates the pieces of one sequence. ``room`` is its remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill_from(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits, and return the remainder."""
        head, remainder = piece.cut(self.room)
        # Copy the ids, since a view would keep the entire document in memory while the window is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, its total
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` within the sequence
    (pieces are contiguous), and ``token_bytes``. At most one sequence is underfilled by more than
    ``config.max_padding``.

    Null or empty text yields only the EOS id, and long texts span several sequences. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Other columns are ignored, and
    empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            Piece(
                doc_id, 0, len(data) // TOKEN_ID.itemsize, np.frombuffer(data, TOKEN_ID)
            )
            for doc_id, data in encode_documents(batches, tokenizer.value, eos_id)
        )
        task_id = TaskContext.get().partitionId()
        return _rows(pack_best_fit(documents, config), 0, task_id, config)

    texts = docs.select(F.col("doc_id").cast("long"), clean_text("text").alias("text"))
    passes = [
        materialize(texts.mapInArrow(pack_partition, from_arrow_schema(_PASS_SCHEMA)))
    ]
    while (max_group_id := passes[-1].agg(F.max("merge_group")).first()[0]) is not None:
        passes.append(
            materialize(
                _merge_leftovers(passes[-1], len(passes), max_group_id == 0, config)
            )
        )
    packed = reduce(DataFrame.unionByName, passes).where(F.col("merge_group").isNull())
    return packed.select(*PLACEMENT_COLUMNS, "token_bytes")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``doc_ids``, their ``offsets``, and ``token_bytes``.

    Sequences are padded to capacity unless their token count is already a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_bytes")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    token_bytes = F.aggregate(
        "parts.token_bytes", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID).tobytes())
    padded = F.rpad(token_bytes, config.capacity * TOKEN_ID.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, token_bytes)
        .otherwise(padded)
        .alias("token_bytes"),
    )


def pack_best_fit(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[PackingWindow]:
    """Pack pieces by best fit, yielding windows as they close and then any that remain open.

    Each piece goes into the open window where it leaves the least free space. If it fits in none
    and the open window limit has been reached, the fullest window is closed.
    """
    windows, get_free_space = [], attrgetter("room")
    for piece in pieces:
        while len(piece.ids) >= config.capacity:
            full_window = PackingWindow(config.capacity)
            piece = full_window.fill_from(piece)
            yield full_window
        while size := len(piece.ids):
            candidates = [window for window in windows if window.room >= size]
            if not candidates and len(windows) < config.open_windows:
                candidates = [PackingWindow(config.capacity)]
                windows += candidates
            window = min(candidates or windows, key=get_free_space)
            if candidates or window.room > config.max_padding:
                piece = window.fill_from(piece)
            if not candidates or window.room == 0:
                windows.remove(window)
                yield window
    yield from windows


def _merge_leftovers(
    previous_pass: DataFrame, level: int, is_final: bool, config: PackingConfig
) -> DataFrame:
    def repack_group(key: tuple, table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        columns = table.sort_by(sort_keys).select(
            ["doc_id", "start", "doc_tokens", "leftover_bytes"]
        )
        pieces = (
            Piece(*metadata, np.frombuffer(data, TOKEN_ID))
            for *metadata, data in zip(*columns.to_pydict().values())
        )
        windows = list(pack_best_fit(pieces, config))
        if is_final:
            # Repack underfilled windows with a single open window, leaving at most one short sequence.
            leftover_pieces = [
                p for w in windows if w.room > config.max_padding for p in w.pieces
            ]
            windows = [
                window for window in windows if window.room <= config.max_padding
            ]
            windows += pack_best_fit(leftover_pieces, replace(config, open_windows=1))
        # The last level finalizes every window, regardless of its free space.
        output_config = (
            replace(config, max_padding=config.capacity) if is_final else config
        )
        return pa.Table.from_batches(
            _rows(windows, level, key[0].as_py(), output_config), _PASS_SCHEMA
        )

    leftovers = previous_pass.drop("token_bytes").where(
        F.col("merge_group").isNotNull()
    )
    return leftovers.groupBy("merge_group").applyInArrow(
        repack_group, from_arrow_schema(_PASS_SCHEMA)
    )


def _rows(
    windows: Iterable[PackingWindow], level: int, task_id: int, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one row per piece, marking underfilled windows for the next level."""
    indexed_windows = enumerate(windows, (level << 58) | (task_id << 32))
    while batch := list(islice(indexed_windows, WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in batch:
            offset = 0
            for doc_id, start, doc_tokens, ids in window.pieces:
                placement = (doc_id, start, len(ids), doc_tokens, sequence_id, offset)
                if window.room > config.max_padding:
                    rows.append(
                        (*placement, task_id // config.fan_in, None, ids.tobytes())
                    )
                else:
                    rows.append((*placement, None, ids.tobytes(), None))
                offset += len(ids)
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PASS_SCHEMA)
