"""Jobs that apply restatements and late-arriving trips to dates that are already loaded."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from flagfall.functions.expressions import aggregate, with_columns
from flagfall.operators.aggregates import daily_checksums, daily_counts
from flagfall.operators.cleaning import build_fact, clean_trips
from flagfall.reports.revenue import (
    ROLLUP_AGGS,
    DAILY_KEYS,
    REVENUE_MEASURES,
    aggregate_daily_totals,
    round_totals,
)
from flagfall.schemas import DOUBLE, REVENUE_DAILY_SCHEMA
from flagfall.sources.folders import DatePartitionedTable
from flagfall.sources.sinks import overwrite_date_partitions
from flagfall.sources.trip_source import RawTripsInput, as_trip_source
from flagfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def replace_restated_days(batch_df: DataFrame, target: DatePartitionedTable) -> None:
    """Overwrite the date partitions present in a restated batch, replacing every fleet's trips."""
    overwrite_date_partitions(clean_trips(batch_df), target)


def repair_late_days(
    raw: RawTripsInput, target: DatePartitionedTable, by_content: bool = False
) -> list[date]:
    """Reload and return the source dates whose row counts differ from the target's.

    The daily load never revisits a date, so this is how late-arriving trips are loaded. As in any
    load, partitions no longer present in the source are kept. Set ``by_content`` to compare
    checksums, which also detects in-place updates but reads all columns on both sides.
    """
    summarize = daily_checksums if by_content else daily_counts
    source = as_trip_source(raw)
    target_stats_df = summarize(target.read())
    mismatched_df = summarize(clean_trips(source.read())).join(
        target_stats_df, target_stats_df.columns, "left_anti"
    )
    days = sorted(row.pickup_date for row in mismatched_df.collect())
    if days:
        overwrite_date_partitions(build_fact(source.read_dates(days)), target)
    log.info("Reloaded %d day(s)", len(days))
    return days


class DailyRevenueReport:
    """Daily revenue table, updated incrementally from batches without rescanning old trips.

    Updates are idempotent: a batch whose name was already applied is skipped. The table also
    stores unrounded sums, so any number of merges matches a full rebuild to the cent.
    """

    _UNROUNDED = {name: f"unrounded_{name}" for name in REVENUE_MEASURES}

    def __init__(self, warehouse: Warehouse, zones: DataFrame):
        unrounded_fields = [
            StructField(name, DOUBLE) for name in self._UNROUNDED.values()
        ]
        schema = StructType([*REVENUE_DAILY_SCHEMA, *unrounded_fields])
        self.table = warehouse.live_dated_table(
            "revenue_by_delivery", schema, "trip_date"
        )
        self._zones = zones

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.table.read().select(*REVENUE_DAILY_SCHEMA.names)

    def rebuild(self, fact: DataFrame) -> None:
        """Rebuild the report from cleaned trips and clear the record of applied batches."""
        self.table.overwrite(self._to_store(aggregate_daily_totals(fact, self._zones)))

    def restate(self, batch_df: DataFrame, name: str) -> bool:
        """Overwrite the dates in a batch of raw trips, dropping groups that no longer have trips."""
        return self.table.merge(
            self._totals(batch_df),
            lambda _, updates_df: self._to_store(updates_df),
            name,
        )

    def add_late(self, batch_df: DataFrame, name: str) -> bool:
        """Add a batch of late-arriving raw trips to the totals of their groups."""
        return self.table.merge(self._totals(batch_df), self._added, name)

    def _totals(self, batch_df: DataFrame) -> DataFrame:
        return aggregate_daily_totals(clean_trips(batch_df), self._zones)

    def _added(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unrounded_df = with_columns(existing_df, **self._UNROUNDED).select(
            *updates_df.columns
        )
        return self._to_store(
            aggregate(unrounded_df.unionByName(updates_df), DAILY_KEYS, **ROLLUP_AGGS)
        )

    def _to_store(self, totals_df: DataFrame) -> DataFrame:
        unrounded_cols = {
            unrounded: name for name, unrounded in self._UNROUNDED.items()
        }
        return round_totals(with_columns(totals_df, **unrounded_cols))
