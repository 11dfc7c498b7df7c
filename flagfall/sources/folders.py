"""Tables stored as directories of Parquet files, either unpartitioned or partitioned by date.

Each table supports one writer at a time. Spark's commit protocol already tolerates executor
loss. Writes that must also tolerate application failure go to a hidden staging directory and are
then renamed into place, which requires a file system with atomic renames.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property
from itertools import islice
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flagfall.functions.expressions import with_columns, literal
from flagfall.operators.frames import create_empty_df
from flagfall.operators.joins import join_on_keys
from flagfall.operators.sizing import create_snapshot
from flagfall.sources.locations import Location, work_folder
from flagfall.sources.required_columns import (
    with_sentinel_defaults,
    fail_on_missing_columns,
)

RENAME_THREADS = 32

TARGET_FILE_BYTES = 128 * 2**20


class ParquetTable:
    """A table backed by a directory of Parquet files.

    If a schema is given, a missing directory reads as an empty table. A ``required`` table, such
    as a source, must exist and contain every column in the schema.

    A write can include a ``receipt``, an idempotency key used to deduplicate retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        required: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.required = required
        self.folder = Location(spark, path)

    def read(self) -> DataFrame:
        """Read the files currently in the table."""
        self._check_not_being_replaced()
        if self.schema and self.required:
            self._check_first_file()
        elif self.schema and not self.folder.exists():
            return create_empty_df(self.spark, self.schema)
        return self._scan([self.folder.path])

    def read_at_least(self, min_rows: int) -> DataFrame:
        """Read progressively more files until ``min_rows`` is reached or the table is exhausted."""
        full_df, files, selected_paths = self.read(), self.folder.files(), []
        while next_paths := [
            file.path for file in islice(files, 7 * len(selected_paths) or 1)
        ]:
            selected_paths += next_paths
            subset_df = self._scan(selected_paths)
            if subset_df.count() >= min_rows:
                return subset_df
        return full_df

    def append(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Append rows to the table."""
        self._publish_due()
        self._writer(df).mode("append").parquet(self.folder.path)

    def overwrite(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Replace all rows and clear idempotency keys. Raise if the directory has unrelated files.

        Existing data is retained until the new data is fully staged. If the job fails during the
        swap, reads raise an error until the next write completes it.
        """
        self._publish_due()
        for entry in self.folder.children():
            if not self._is_own(entry.name):
                raise FileExistsError(
                    f"Not replacing {self.folder.path}, which holds {entry.name}"
                )
        with work_folder(self._beside) as staging_dir:
            self._writer(df).parquet((staging_dir / "rows").path)
            if self.folder.exists():
                (self._beside / "due" / staging_dir.name).touch()
                self._publish_due()
            else:
                (staging_dir / "rows").move_to(self.folder)

    def append_once(self, df: DataFrame, receipt: str) -> bool:
        """Append rows idempotently. Return False if ``receipt`` was already committed."""
        return self._change_once("append", receipt, self._writer(df).parquet)

    def has_receipt(self, receipt: str) -> bool:
        """Return whether the write with this idempotency key is fully committed."""
        return (self.folder / "_receipts" / _idempotency_file_name(receipt)).exists()

    @cached_property
    def _beside(self) -> Location:
        """The overwrite staging area, outside the table because Spark clears the whole directory."""
        return self.folder.parent / "_replacements" / self.folder.name

    def _check_not_being_replaced(self) -> None:
        if (self._beside / "due").children():
            raise RuntimeError(f"The replacement of {self.folder.path} is not finished")

    def _check_first_file(self) -> None:
        """Fail fast if the first file is missing columns. Other files are validated on read."""
        for file in islice(self.folder.files(), 1):
            file_columns = self._read_parts(self.spark.read, [file.path]).columns
            if missing := set(self.schema.names) - {
                name.lower() for name in file_columns
            }:
                raise ValueError(
                    f"{file.path} lacks the columns {', '.join(sorted(missing))}"
                )

    def _is_own(self, name: str) -> bool:
        return name.startswith("part-")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema) if self.schema else self.spark.read

    def _scan(self, paths: list[str]) -> DataFrame:
        if not (self.schema and self.required):
            return self._conformed(self._read_parts(self._reader(), paths))
        reader = self.spark.read.schema(with_sentinel_defaults(self.schema))
        return self._conformed(
            fail_on_missing_columns(self._read_parts(reader, paths), self.schema)
        )

    def _read_parts(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Read the given files or subdirectories, preserving partition columns."""
        if paths != [self.folder.path]:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conformed(df).write

    def _conformed(self, df: DataFrame) -> DataFrame:
        expected_columns = self.schema.names if self.schema else df.columns
        return df if df.columns == expected_columns else df.select(*expected_columns)

    def _change_once(
        self, operation: str, receipt: str, write_fn: Callable[[str], None]
    ) -> bool:
        """Write idempotently: stage the data, create a pending marker, then commit.

        A failure before the marker is created leaves the table unchanged. After that point, the
        next write completes this commit first. Once committed, the marker is renamed to record
        the idempotency key.
        """
        self._publish_due()
        if self.has_receipt(receipt):
            return False
        with work_folder(self.folder / "_work") as staging_dir:
            write_fn((staging_dir / "rows").path)
            (
                self.folder
                / "_due"
                / f"{operation}.{staging_dir.name}.{_idempotency_file_name(receipt)}"
            ).touch()
            self._publish_due()
        return True

    def _publish_due(self) -> None:
        """Complete pending commits, including those left by a failed job.

        Every write calls this first so that a later recovery cannot overwrite its data.
        """
        for marker in (self._beside / "due").children():
            self._swap_in(self._beside / marker.name)
            marker.move_to(self._beside / marker.name / "done")
        for marker in (self.folder / "_due").children():
            operation, staging_id, receipt = marker.name.split(".", 2)
            self._publish(operation, self.folder / "_work" / staging_id / "rows")
            marker.move_to(self.folder / "_receipts" / receipt)

    def _publish(self, operation: str, staging_dir: Location) -> None:
        _move_files(staging_dir, self.folder)

    def _swap_in(self, staging_dir: Location) -> None:
        if not (staging_dir / "cleared").exists():
            empty_writer = self._writer(
                self._reader().parquet((staging_dir / "rows").path).limit(0)
            )
            empty_writer.option("partitionOverwriteMode", "static").parquet(
                self.folder.path, "overwrite"
            )
            (staging_dir / "cleared").touch()
        _move_files(staging_dir / "rows", self.folder)


class DatePartitionedTable(ParquetTable):
    """A Parquet table partitioned by a date column, so dates can be overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        required: bool = False,
    ):
        super().__init__(spark, path, schema, required)
        self.column = partition_column

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing files in other partitions."""
        self._check_not_being_replaced()
        partitions = [
            self.folder / f"{self.column}={day}" for day in sorted(set(dates))
        ]
        paths = [partition.path for partition in partitions if partition.exists()]
        return self._scan(paths) if paths else create_empty_df(self.spark, self.schema)

    def dates(self, since: date | None = None) -> list[date]:
        """Return the sorted partition dates that have files, without scanning data."""
        start_date = since or date.min
        return [
            day
            for day, partition in self._dates()
            if day >= start_date and any(partition.files())
        ]

    def latest_date(self) -> date | None:
        """Return the latest partition date that has files, without scanning data."""
        return next(
            (
                day
                for day, partition in reversed(self._dates())
                if any(partition.files())
            ),
            None,
        )

    def file_versions(self) -> dict[date, str]:
        """Return a fingerprint for each partition that changes whenever its files change.

        An append changes the file count. A rewrite changes the file names, which include the job ID.
        """
        return {
            day: f"{partition.usage()} {file.name}"
            for day, partition in self._dates()
            for file in islice(partition.files(), 1)
        }

    def read_latest(self) -> DataFrame:
        """Read the latest date partition."""
        latest = self.latest_date()
        return self.read_dates([latest] if latest else [])

    def replace_dates(self, df: DataFrame) -> None:
        """Write ``df`` with dynamic partition overwrite, leaving other dates unchanged."""
        self._publish_due()
        self._write_dates(self._writer(df))

    def add_dates(self, df: DataFrame) -> list[date]:
        """Write new partitions and return their dates. Raise if any already has data.

        Partitions are staged together, then each is committed atomically in date order. A failed
        run therefore never leaves a missing or incomplete partition before the latest one.
        """
        self._publish_due()
        with work_folder(self.folder / "_work") as staging_dir:
            self._writer(df).parquet((staging_dir / "rows").path)
            new_partitions = self._dates(staging_dir / "rows")
            existing_partitions = dict(self._dates())
            if any(
                any(existing_partitions[day].files())
                for day, _ in new_partitions
                if day in existing_partitions
            ):
                raise FileExistsError(
                    f"{self.folder.path} already holds some of the dates"
                )
            _move_files(staging_dir / "rows", self.folder)
        return [day for day, _ in new_partitions]

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        receipt: str | None = None,
    ) -> bool:
        """Overwrite the partitions in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        Skip the write if ``receipt`` was already committed. Return whether the table was changed.
        """
        self._publish_due()
        if receipt and self.has_receipt(receipt):
            return False
        snapshot = create_snapshot(
            updates_df, dates=f"collect_set(string({self.column}))"
        )
        dates = [date.fromisoformat(day) for day in snapshot.figures["dates"]]

        def write_merged(path: str) -> None:
            self._conformed(
                merge_fn(self.read_dates(dates), snapshot.rows)
            ).write.parquet(path)

        return bool(dates) and self._change_once(
            "replace", receipt or uuid.uuid4().hex, write_merged
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with matching keys in the affected partitions."""

        def apply_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return join_on_keys(
                existing_df, incoming_df.select(*keys), keys, "left_anti"
            ).unionByName(incoming_df)

        self.merge(updates_df, apply_upsert)

    def file_usage(self) -> dict[date, tuple[int, int]]:
        """Return each partition's data file count and total size in bytes."""
        sizes_by_date = {
            day: partition.file_sizes() for day, partition in self._dates()
        }
        return {
            day: (len(sizes), sum(sizes))
            for day, sizes in sizes_by_date.items()
            if sizes
        }

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Compact partitions that have too many files for their size and return their dates."""
        self._publish_due()
        target_file_counts = {
            day: target_count
            for day, (file_count, total_bytes) in self.file_usage().items()
            if file_count > (target_count := math.ceil(total_bytes / target_bytes))
        }
        if target_file_counts:
            when_clauses = " ".join(
                f"WHEN {literal(day)} THEN {file_count}"
                for day, file_count in target_file_counts.items()
            )
            hash_expr = "xxhash64(_metadata.file_name, _metadata.row_index)"
            bucket_expr = f"pmod({hash_expr}, CASE {self.column} {when_clauses} END)"
            bucketed_df = with_columns(
                self._with_date(self.read_dates(target_file_counts)), _slot=bucket_expr
            )
            self._change_once("compact", uuid.uuid4().hex, bucketed_df.write.parquet)
        return list(target_file_counts)

    def _dates(self, parent: Location | None = None) -> list[tuple[date, Location]]:
        """List each partition's date and directory in ascending date order."""
        partitions = (
            (entry.name.partition("=")[2], entry)
            for entry in (parent or self.folder).children()
        )
        return [
            (date.fromisoformat(value), partition)
            for value, partition in partitions
            if value[:1].isdigit()
        ]

    def _is_own(self, name: str) -> bool:
        return name.startswith(f"{self.column}=")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance so small partitions produce one file and skewed ones are split across tasks.
        return (
            self._with_date(df)
            .hint("rebalance", self.column)
            .write.partitionBy(self.column)
        )

    def _with_date(self, df: DataFrame) -> DataFrame:
        return self._conformed(df)

    def _write_dates(self, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, "overwrite"
        )

    def _publish(self, operation: str, staging_dir: Location) -> None:
        if operation == "replace":
            self._write_dates(self._writer(self._reader().parquet(staging_dir.path)))
        elif operation == "compact":
            repartitioned_df = self.spark.read.parquet(staging_dir.path).repartition(
                self.column, "_slot"
            )
            self._write_dates(
                repartitioned_df.drop("_slot").write.partitionBy(self.column)
            )
        else:
            super()._publish(operation, staging_dir)


def _move_files(source: Location, target: Location) -> None:
    """Move the remaining contents of ``source`` to ``target``.

    Partitions are moved in order, each with a single rename, or file by file if the target
    partition already exists.
    """
    entries = source.children()
    for partition in (entry for entry in entries if "=" in entry.name):
        if (target / partition.name).exists():
            _move_files(partition, target / partition.name)
        else:
            partition.move_to(target / partition.name)
    files = [entry for entry in entries if "=" not in entry.name]
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        map_fn = pool.map if len(files) > RENAME_THREADS else map
        list(map_fn(lambda file: file.move_to(target / file.name), files))


def _idempotency_file_name(receipt: str) -> str:
    return "for-" + quote(receipt, safe="")
