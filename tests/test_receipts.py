"""Test that overwriting a table clears its receipts (idempotency markers), even if interrupted."""

from flagfall.sources.folders import DatePartitionedTable
from tests.faults import stopped_at


def added(stored, changes):
    return stored.unionByName(changes)


def test_merge_ignores_stale_receipt_after_interrupted_overwrite(spark, tmp_path):
    df = spark.sql("SELECT 1 AS trips, DATE'2024-01-01' AS day")
    table = DatePartitionedTable(spark, str(tmp_path / "table"), df.schema, "day")
    assert table.merge(df, added, "delivery")
    with stopped_at(DatePartitionedTable, "_swap_in"):
        table.overwrite(df)
    assert table.merge(df, added, "delivery")
    assert not table.merge(df, added, "delivery")
    assert table.read().count() == 2
