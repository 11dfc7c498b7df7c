"""Staging tables that store each fleet's data unchanged and track each row's source file."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.expressions import with_columns
from flagfall.operators.frames import union_by_name
from flagfall.session import side_by_side
from flagfall.sources.jdbc import JdbcTable
from flagfall.sources.locations import Location, work_folder
from flagfall.sources.parquet_files import (
    PartFile,
    list_part_files,
    read_grouped_by_schema,
)
from flagfall.sources.scans import scan_trip_files


class ManifestEntry(NamedTuple):
    """A Parquet file or directory of part files, and its target staging table."""

    file: str
    table: str


class StagingTable:
    """A fleet's staging table, partitioned by ``run_no``, with a ``source_file`` lineage column.

    Each run's partition contains a marker for every part file it loaded and is committed with a
    single rename.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def runs(self) -> list[int]:
        """Return the sorted numbers of the runs that staged files."""
        return sorted(
            int(_partition_value(run_dir)) for run_dir in self.folder.children()
        )

    def read(self) -> DataFrame:
        """Read all staged rows."""
        return union_by_name([self.read_run(run_no) for run_no in self.runs()])

    def read_run(self, run_no: int) -> DataFrame:
        """Read the rows staged by one run, with the columns of that run's source files."""
        run_dir = self.folder / f"run_no={run_no}"
        return self.spark.read.option("basePath", self.folder.path).parquet(
            run_dir.path
        )

    def add(self, files: Iterable[str], run_no: int) -> list[str]:
        """Append all unstaged part files in one write and return the inputs they belong to.

        Raises ``ValueError`` if a previously staged part of an input was removed or changed,
        because neither skipping nor reloading that input would give the correct rows.
        """
        files_by_path = {Location(self.spark, file).full_path: file for file in files}
        markers = [
            m.name
            for run_dir in self.folder.children()
            for m in (run_dir / "_parts").children()
        ]
        markers_by_path_hash = defaultdict(set)
        for marker in markers:
            markers_by_path_hash[marker.partition(".")[0]].add(marker)

        new_parts, added_files = {}, []
        for path, file in files_by_path.items():
            parts = {
                _part_marker_name(part): part
                for part in list_part_files([Location(self.spark, path)])
            }
            staged_markers = markers_by_path_hash[_hash_path(path)]
            if staged_markers - parts.keys():
                raise ValueError(
                    f"{file} has changed since it was staged; restate its days"
                )
            if parts.keys() - staged_markers:
                new_parts |= {
                    marker: part
                    for marker, part in parts.items()
                    if marker not in staged_markers
                }
                added_files.append(file)
        if new_parts:
            self._store(new_parts, run_no)
        return added_files

    def _store(self, parts: Mapping[str, PartFile], run_no: int) -> None:
        dfs = read_grouped_by_schema(list(parts.values()))
        dfs_with_source = [
            with_columns(df, source_file="_metadata.file_path") for df in dfs
        ]
        with work_folder(self.folder / "_work") as temp_dir:
            run_dir = temp_dir / "rows"
            union_by_name(dfs_with_source).write.parquet(run_dir.path)
            for marker in parts:
                (run_dir / "_parts" / marker).touch()
            run_dir.move_to(self.folder / f"run_no={run_no}")


def append_staging(
    spark: SparkSession, manifest: Iterable[tuple[str, str]], target: str
) -> list[ManifestEntry]:
    """Append each file in the manifest to its staging table under ``target``.

    Rows are not cleaned or filtered. Part files already staged from the same path are skipped, so
    reruns are idempotent. Returns the entries for which this run staged at least one part file.
    """
    root = Location(spark, target)
    files_by_table = _group_files_by_table(manifest)
    previous_runs = [
        run
        for table in root.children()
        for run in StagingTable(spark, table.path).runs()
    ]
    run_no = max(previous_runs, default=0) + 1

    def stage_table(table: str) -> list[ManifestEntry]:
        added_files = StagingTable(spark, (root / table).path).add(
            files_by_table[table], run_no
        )
        return [ManifestEntry(file, table) for file in added_files]

    return [
        entry
        for entries in side_by_side(spark, stage_table, files_by_table)
        for entry in entries
    ]


def append_staging_to_database(
    spark: SparkSession,
    manifest: Iterable[tuple[str, str]],
    url: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Append each file in the manifest to its JDBC table. Loaded files are not tracked."""
    for table, files in _group_files_by_table(manifest).items():
        JdbcTable(spark, url, table, options=options).append(
            scan_trip_files(spark, files)
        )


def _group_files_by_table(manifest: Iterable[tuple[str, str]]) -> dict[str, list[str]]:
    files_by_table = defaultdict(list)
    for file, table in manifest:
        files_by_table[table].append(str(file))
    return files_by_table


def _part_marker_name(part: PartFile) -> str:
    """Build a part file's marker name from its input path, relative path and size."""
    [size] = part.file.file_sizes()
    return f"{_hash_path(part.delivery.path)}.{_hash_path(part.name)}.{size}"


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:24]


def _partition_value(partition_dir: Location) -> str:
    return partition_dir.name.partition("=")[2]
