"""Tests for Spark tasks that fail partway through and are retried, as after executor loss."""

import pytest
from pyspark import TaskContext

from flagfall.operators.cleaning import clean_trips
from flagfall.operators.sizing import create_snapshot
from flagfall.plans.loading import load_pending
from flagfall.reports.earnings import earnings_heatmap
from flagfall.sources.dataset import read_raw
from tests.comparison import assert_same_rows


@pytest.fixture
def raw(spark, awkward_dir):
    return read_raw(spark, awkward_dir)


@pytest.fixture
def flaky(raw):
    """Return the raw trips, with each task failing its first attempt after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionAbortedError("stopped by the test")

    return raw.mapInArrow(fail_first_attempt, raw.schema)


def test_retried_writes_do_not_duplicate_rows(raw, flaky, warehouse):
    warehouse.raw.append_once(flaky, "delivery")
    load_pending(flaky, warehouse.fact)
    assert_same_rows(warehouse.raw.read(), raw)
    assert_same_rows(warehouse.fact.read(), clean_trips(raw))


def test_snapshot_metrics_exclude_failed_attempts(raw, flaky):
    snapshot = create_snapshot(flaky, rows="count(*)")
    assert snapshot.figures["rows"] == snapshot.rows.count() == raw.count()


def test_exact_median_tolerates_retries_in_both_scans(raw, flaky):
    assert_same_rows(
        earnings_heatmap(clean_trips(flaky)), earnings_heatmap(clean_trips(raw))
    )
