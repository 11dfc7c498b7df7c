"""Save and load a fitted model's arrays on any file system that Spark can access."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    """Write a Parquet table with one row per named array. Fails if ``folder`` already exists."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).write.parquet(folder, compression="zstd")


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``. Pickle is disabled to prevent code execution."""
    rows = spark.read.parquet(folder).collect()
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
