"""Read landing directories as streams and start checkpointed streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from flagfall.schemas import RAW_TRIPS_SCHEMA

# Spark ignores files more than maxFileAge (default: seven days) older than the newest file seen.
# Moved and restored files keep their original modification times and must not be skipped.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_STREAM_START_LOCK = threading.Lock()


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType = RAW_TRIPS_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, reading each once. Defaults to the raw trip schema."""
    return (
        _landing_reader(spark, files_per_batch).schema(schema).parquet(str(landing_dir))
    )


def watch_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory once, without opening the file."""
    reader = (
        _landing_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(str(landing_dir)).select("path")


def start_stream(
    stream_df: DataFrame,
    output_mode: Literal["append", "update", "complete"],
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its idempotency key to ``write_batch``.

    The key is stable across replays. If ``every`` is a trigger interval such as ``"1 minute"``, the
    query keeps running. Otherwise it processes the available data and stops. Either way, a restart
    resumes from the checkpoint.

    ``state_partitions`` is fixed on the first start and defaults to the session's shuffle partition
    count. Every batch commits one file per partition, so fewer are faster when the state is small.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"stream-{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    with (
        _override_shuffle_partitions(spark, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()


def _landing_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int
) -> Iterator[None]:
    """Temporarily set the shuffle partition count while a query starts and copies the config."""
    config_key = "spark.sql.shuffle.partitions"
    with _STREAM_START_LOCK:
        original_value = spark.conf.get(config_key)
        spark.conf.set(config_key, partitions)
        try:
            yield
        finally:
            spark.conf.set(config_key, original_value)
