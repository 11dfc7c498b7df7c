"""File listing and renaming on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path to a file or directory that may not exist."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark, self._parent = spark, parent
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def full_path(self) -> str:
        """The normalized, fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self.full_path.rpartition("/")[0], self)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list["Location"]:
        """List the entries visible to Spark, sorted by name. Empty if the directory is missing."""
        return sorted(self._entries(), key=lambda entry: entry.name)

    def files(self) -> Iterator["Location"]:
        """Lazily yield this file, or the files under this directory, in no particular order."""
        if self._file_system.isFile(self._hadoop_path):
            yield self
        else:
            for entry in self._entries():
                yield from entry.files()

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this directory."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file from :meth:`files`."""
        return [
            self._file_system.getFileStatus(f._hadoop_path).getLen()
            for f in self.files()
        ]

    def parquet_schema(self) -> str:
        """Return the schema from this Parquet file's footer as a string."""
        input_file_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        input_file = input_file_cls.fromPath(
            self._hadoop_path, self._file_system.getConf()
        )
        with closing(reader_cls.open(input_file)) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._file_system.createNewFile(self._hadoop_path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path. Raise if it already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raise if ``target`` already exists."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _entries(self) -> Iterator["Location"]:
        if self.exists():
            listing = self._file_system.listStatusIterator(self._hadoop_path)
            while listing.hasNext():
                name = listing.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield self / name

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@contextmanager
def work_folder(parent: Location) -> Iterator[Location]:
    """Create a unique staging directory, deleted on success and kept for recovery on failure."""
    staging_dir = parent / uuid.uuid4().hex
    staging_dir.make_folder()
    yield staging_dir
    staging_dir._file_system.delete(staging_dir._hadoop_path, True)
