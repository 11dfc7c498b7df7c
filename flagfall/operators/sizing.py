"""Checkpoints with size metrics, and size-based broadcast hints."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from flagfall.functions.expressions import alias_exprs, quoted
from flagfall.session import get_checkpoint_dir

# A join side above this threshold is shuffled, and adaptive query execution handles any skew.
BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame saved to the shared checkpoint directory, with metrics observed during the write."""

    rows: DataFrame
    size_in_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size_in_bytes <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, otherwise a sort-merge join hint."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_snapshot(df: DataFrame, /, **aggs: str) -> Snapshot:
    """Checkpoint a flat DataFrame, computing its size and the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = {"_bytes": f"sum({_row_size_expr(df.schema)})", **aggs}
    checkpointed = checkpoint_df(
        df.observe(observation, *map(F.expr, alias_exprs(metric_exprs)))
    )
    metrics = dict(observation.get)
    return Snapshot(checkpointed, metrics.pop("_bytes") or 0, metrics)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    The estimate is based on file sizes and is very large if no statistics are available.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's source files are small."""
    # Decoded rows take several times as much space as the compressed files.
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_BYTES // 8 else df


def _row_size_expr(schema: StructType) -> str:
    length_exprs = [
        f"coalesce(octet_length({quoted(field.name)}), 0)"
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return " + ".join([f"{8 * (len(schema) + 1)}L", *length_exprs])
