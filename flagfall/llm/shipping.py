"""Distribute this package and tokenizer files to executors that share no disk with the driver."""

import io
import os
import threading
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import Broadcast
from pyspark.sql import SparkSession

from flagfall.session import new_scratch_path
from flagfall.sources.locations import Location

MAX_TOKENIZER_BYTES = 64 * 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "flagfall-for-tasks.zip"
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        archive_location = Location(spark, new_scratch_path(spark)) / _ARCHIVE_NAME
        archive_location.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_location.path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a driver-local tokenizer file and ship the package that reads it."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())
