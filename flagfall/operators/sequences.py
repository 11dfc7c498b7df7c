"""Clamped running totals and chain traversal, parallelised so no task processes a whole sequence."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.operators.sizing import checkpoint_df, create_snapshot
from flagfall.schemas import LONG

UNBOUNDED = 2**60

# Any sequence of clamped additions composes into a single one: a step, a lower and an upper bound.
_PREFIX_COLUMNS = ("earlier_step", "earlier_least", "earlier_most")


def with_clamped_running_total(
    df: DataFrame, keys: Sequence[str], block_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``total``, a clamped running total per key that starts at 0 and excludes the current row.

    Each row adds its ``step`` and then clamps the total between its ``least`` and ``most``. A key's
    blocks are scanned in parallel and then combined using one summary row per block. ``order_by``
    must be unique within a block. No job is triggered, so the caller's shuffles can be reused.
    """
    scanned = _with_prefix_scan(df, [*keys, block_col], order_by)
    bound_exprs = {
        bound: _clamp_expr(f"earlier_{bound} + step", "least", "most")
        for bound in ("least", "most")
    }
    block_summaries = aggregate(
        scanned,
        [*keys, block_col],
        step="sum(step)",
        **{bound: f"max_by({expr}, place)" for bound, expr in bound_exprs.items()},
    )
    opening_totals = _with_prefix_scan(block_summaries, keys, [block_col]).selectExpr(
        *keys, block_col, f"{_clamp_expr(*_PREFIX_COLUMNS)} AS opening"
    )
    total_expr = _clamp_expr("opening + earlier_step", *_PREFIX_COLUMNS[1:])
    return scanned.join(opening_totals, [*keys, block_col]).selectExpr(
        *df.columns, f"{total_expr} AS total"
    )


def find_chain_heads(edges: DataFrame) -> DataFrame:
    """Find the chain ``head`` for each ``id`` that has a predecessor in ``previous``.

    Uses pointer jumping: each pass doubles the distance covered and skips rows already resolved.
    """
    pointers = checkpoint_df(
        edges.selectExpr("id", "previous AS head", "false AS arrived")
    )
    while True:
        ancestors = pointers.toDF("head", "further", "has_arrived")
        advanced = pointers.filter("NOT arrived").join(ancestors, "head", "left")
        advanced = advanced.selectExpr(
            "id", "coalesce(further, head)", "has_arrived IS NOT FALSE"
        )
        snapshot = create_snapshot(
            pointers.filter("arrived").union(advanced), open="count_if(NOT arrived)"
        )
        pointers = snapshot.rows
        if not snapshot.figures["open"]:
            return pointers.drop("arrived")


def _with_prefix_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = []
            columns = (
                batch.select(["place", "step", "least", "most"]).to_pydict().values()
            )
            for row_number, step, min_total, max_total in zip(*columns):
                if row_number == 1:
                    step_sum, low, high = 0, -UNBOUNDED, UNBOUNDED
                prefixes.append((step_sum, low, high))
                step_sum += step
                low = min(max(low + step, min_total), max_total)
                high = min(max(high + step, min_total), max_total)
            prefix_arrays = [pa.array(column, pa.int64()) for column in zip(*prefixes)]
            yield pa.record_batch(
                [*batch.columns, *prefix_arrays],
                [*batch.schema.names, *_PREFIX_COLUMNS],
            )

    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    numbered = with_columns(df, place=f"row_number() {window}").sortWithinPartitions(
        *keys, *order_by
    )
    schema = StructType(
        [*numbered.schema, *(StructField(name, LONG) for name in _PREFIX_COLUMNS)]
    )
    return numbered.mapInArrow(scan_batches, schema)


def _clamp_expr(value: str, lower: str, upper: str) -> str:
    return f"least(greatest({value}, {lower}), {upper})"
