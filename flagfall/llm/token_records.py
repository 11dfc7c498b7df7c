"""Store token ids in length-delimited record files for sequential or shuffled reads.

A dataset is a folder containing ``shards``, in the layout defined by ``record_format``, and a
Parquet ``manifest`` that lists them in order. The manifest is written last and lists only files
from successful tasks, so readers never see partial output from retried tasks or aborted jobs. Tasks
use ``pyarrow.fs`` and never rename files, so the folder can be on a shared mount, HDFS or an object
store.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm import record_format
from flagfall.llm.batches import clean_text
from flagfall.llm.encoding import TOKEN_ID, encode_documents
from flagfall.llm.record_format import INDEX_ENTRY, CorruptRecordError
from flagfall.llm.shipping import broadcast_tokenizer
from flagfall.sources.locations import Location

SHARD_BYTES = 256 * 2**20
# Approximate chunk size for framing, writing, reading and verifying records.
RUN_BYTES = 2 * 2**20


def _long_fields(*names: str) -> list[pa.Field]:
    return [pa.field(name, pa.int64()) for name in names]


_SHARD_SCHEMA = pa.schema(
    [("shard", pa.string()), *_long_fields("n_records", "n_tokens", "n_bytes")]
)
_ENTRY_SCHEMA = pa.schema(
    [("shard", pa.string()), *_long_fields("record", "start", "offset", "size")]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_long_fields("record", "doc_id", "start", "n_tokens"),
        ("token_bytes", pa.binary()),
    ]
)


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one tokenized record per row in ascending ``doc_id`` order and return the manifest.

    Each record holds the full ``text`` followed by ``eos_id``, or only ``eos_id`` if the text is
    null or empty. Rows with a null ``doc_id`` come first, and ties are broken by a hash of the
    text. Other columns are ignored, and empty input produces an empty manifest. Fails if the folder
    already has a manifest.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    shards = _ShardFolder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_documents(batches, tokenizer_broadcast.value, eos_id)
        chunks = _batch_by_size(
            ((len(doc[1]), doc) for doc in documents), min(RUN_BYTES, shard_bytes)
        )
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for shard_number, first_chunk in zip(count(), chunks):
            shard_name = f"{partition_id:08d}-{shard_number:06d}-{attempt_id}"
            manifest_row = shards.write(
                shard_name, chain([first_chunk], chunks), shard_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_row], _SHARD_SCHEMA)

    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    shard_stats = (
        docs.select(F.col("doc_id").cast("long"), clean_text("text").alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA))
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offsets = {
        f"first_{unit}": F.coalesce(
            F.sum(f"n_{unit}s").over(preceding_shards), F.lit(0)
        )
        for unit in ("record", "token")
    }
    shard_stats.withColumns(start_offsets).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its name, sizes, and starting record and token offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's number, ``doc_id``, ``start`` (token offset), ``n_tokens`` and token ids.

    With a seed, records are returned in a reproducible random order. Only the index entries are
    shuffled, and each record is then fetched by offset. Any file corruption raises an error.
    """
    shards = _ShardFolder(spark, folder)
    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )

    def read_index_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from shards.read_index(shard).to_batches(10_000)

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_entries = (
            (entry["size"], entry) for batch in batches for entry in batch.to_pylist()
        )
        return map(shards.fetch, _batch_by_size(sized_entries, RUN_BYTES))

    if shuffle_seed is None:
        return partitioned_manifest.sortWithinPartitions("shard").mapInArrow(
            lambda batches: fetch_records(read_index_entries(batches)),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    sort_keys = (F.xxhash64(F.lit(shuffle_seed), "record"), F.col("record"))
    return (
        partitioned_manifest.mapInArrow(
            read_index_entries, from_arrow_schema(_ENTRY_SCHEMA)
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


class _ShardFolder:
    """Executor-side reader and writer for a dataset's record and index files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._address = (Location(spark, folder) / "shards").full_path

    def write(self, shard_name: str, chunks: Iterator[list], max_bytes: int) -> dict:
        """Write chunks of documents until the shard is full, and return its manifest row."""
        fs, path = self._open()
        fs.create_dir(path)
        n_records = n_tokens = n_bytes = 0
        with (
            fs.open_output_stream(f"{path}/{shard_name}.records") as data_file,
            fs.open_output_stream(f"{path}/{shard_name}.index") as index_file,
        ):
            while n_bytes < max_bytes and (chunk := next(chunks, None)):
                frames = record_format.frame(
                    [record_format.serialize(*doc) for doc in chunk]
                )
                entries = []
                for (_, token_bytes), frame in zip(chunk, frames):
                    entries.append((n_bytes, len(frame), n_tokens))
                    n_bytes += len(frame)
                    n_tokens += len(token_bytes) // TOKEN_ID.itemsize
                n_records += len(chunk)
                data_file.write(b"".join(frames))
                index_file.write(np.array(entries, INDEX_ENTRY).tobytes())
        return {
            "shard": shard_name,
            "n_records": n_records,
            "n_tokens": n_tokens,
            "n_bytes": n_bytes,
        }

    def read_index(self, shard: dict) -> pa.Table:
        """Read the index for a manifest row, with dataset-wide record numbers and token offsets."""
        fs, path = self._open()
        with fs.open_input_stream(f"{path}/{shard['shard']}.index") as index_file:
            data = index_file.read()
        if len(data) != shard["n_records"] * INDEX_ENTRY.itemsize:
            raise CorruptRecordError(
                f"The index of {shard['shard']} has the wrong length"
            )
        entries = np.frombuffer(data, INDEX_ENTRY)
        columns = [
            pa.repeat(shard["shard"], len(entries)),
            shard["first_record"] + np.arange(len(entries)),
            shard["first_token"] + entries["tokens_before"],
            entries["offset"],
            entries["size"],
        ]
        return pa.table(columns, schema=_ENTRY_SCHEMA)

    def fetch(self, entries: list[dict]) -> pa.RecordBatch:
        """Return verified records in the order of ``entries``, opening each file only once."""
        fs, path = self._open()
        payloads = {}
        for shard_name, group in groupby(
            sorted(entries, key=itemgetter("record")), itemgetter("shard")
        ):
            shard_entries = list(group)
            with closing(
                fs.open_input_file(f"{path}/{shard_name}.records")
            ) as data_file:
                frames = list(_read_frames(data_file, shard_entries))
            record_numbers = (entry["record"] for entry in shard_entries)
            payloads.update(
                zip(record_numbers, record_format.unframe(frames, shard_name))
            )
        rows = []
        for entry in entries:
            doc_id, token_bytes = record_format.deserialize(payloads[entry["record"]])
            n_tokens = len(token_bytes) // TOKEN_ID.itemsize
            rows.append(
                (entry["record"], doc_id, entry["start"], n_tokens, token_bytes)
            )
        return pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, _, path = self._address.partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), path
        return pyarrow.fs.FileSystem.from_uri(
            f"s3:{path}" if scheme == "s3a" else self._address
        )


def _read_frames(data_file: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Yield frames for entries in ascending order, using one read per contiguous record range."""
    for _, group in groupby(
        enumerate(entries), lambda pair: pair[1]["record"] - pair[0]
    ):
        contiguous_entries = [entry for _, entry in group]
        block_offset = contiguous_entries[0]["offset"]
        block = data_file.read_at(
            sum(entry["size"] for entry in contiguous_entries), block_offset
        )
        for entry in contiguous_entries:
            start = entry["offset"] - block_offset
            yield block[start : start + entry["size"]]


def _batch_by_size(
    sized_items: Iterable[tuple[int, object]], max_bytes: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once its size reaches ``max_bytes``."""
    chunk, chunk_bytes = [], 0
    for size, item in sized_items:
        chunk.append(item)
        chunk_bytes += size + record_format.FRAMING_BYTES
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
