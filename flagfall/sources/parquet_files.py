"""Read Parquet files with different schemas, using one scan per schema."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame

from flagfall.sources.locations import Location

FOOTER_THREADS = 16


class PartFile(NamedTuple):
    """A Parquet file and the input file or directory (``delivery``) it was listed from."""

    delivery: Location
    file: Location

    @property
    def name(self) -> str:
        """The file's path relative to ``delivery``, or an empty string if they are the same."""
        return self.file.path.removeprefix(self.delivery.path)


def list_part_files(locations: Iterable[Location]) -> list[PartFile]:
    """List the part files at each location, which may be a Parquet file or a directory."""
    parts = []
    for location in locations:
        files = list(location.files())
        if not files and not location.exists():
            raise FileNotFoundError(location.path)
        parts += [PartFile(location, file) for file in files]
    return parts


def read_grouped_by_schema(parts: Sequence[PartFile]) -> list[DataFrame]:
    """Read files grouped by schema, including partition columns inferred from their paths."""
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        schemas = list(pool.map(lambda part: part.file.parquet_schema(), parts))
    groups = defaultdict(list)
    for part, schema in zip(parts, schemas):
        is_partitioned = "=" in part.name.rpartition("/")[0]
        groups[schema, part.delivery.path if is_partitioned else None].append(
            part.file.path
        )
    return [
        parts[0]
        .file.spark.read.options(**({"basePath": base_path} if base_path else {}))
        .parquet(*paths)
        for (_, base_path), paths in groups.items()
    ]
