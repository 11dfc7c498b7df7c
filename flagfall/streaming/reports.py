"""Reports maintained incrementally from a stream of raw trips.

Spark's state store holds the running aggregates. Each micro-batch writes their updated values
rather than deltas, so replaying it after a restart is idempotent. Larger reports rewrite only the
month partitions that changed; small reports are overwritten in full.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from flagfall.functions.calendar import from_epoch_seconds, hour_start, month_start
from flagfall.functions.conditions import KNOWN_FLEET
from flagfall.functions.expressions import aggregate, with_columns
from flagfall.functions.grades import FAIL_RATIO
from flagfall.operators.aggregates import sum_by_group
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.columns import add_calendar_columns, add_derived_columns
from flagfall.operators.filters import filter_duration
from flagfall.operators.frames import create_empty_df
from flagfall.operators.joins import lookup_zone
from flagfall.quality.rules import Rules, evaluate_rules, standard_rules
from flagfall.reports.migration import (
    YELLOW_TO_GREEN,
    Migration,
    build_cohort_bitmasks,
    count_migration,
)
from flagfall.reports.revenue import DAILY_KEYS, REVENUE_MEASURES
from flagfall.reports.speed import aggregate_demand
from flagfall.reports.windows import (
    WINDOW_DAYS,
    aggregate_by_fleet_and_date,
    aggregate_sliding_windows,
)
from flagfall.schemas import DATE, FACT_TRIPS_SCHEMA
from flagfall.sources.folders import DatePartitionedTable, ParquetTable
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming.runner import start_stream


@dataclass
class LiveReport(ABC):
    """A small streaming report that is overwritten in full on every micro-batch."""

    name: ClassVar[str]
    mode: ClassVar[str] = "complete"

    warehouse: Warehouse

    @abstractmethod
    def state(self, fact_df: DataFrame) -> DataFrame:
        """Build the running aggregate of cleaned trips that is kept in the state store."""

    def rows(self, state_df: DataFrame) -> DataFrame:
        """Derive the report rows from the running aggregate."""
        return state_df

    def start(
        self,
        trips: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start processing raw trips at a trigger interval, or until available data is consumed."""
        table = self._table()
        return start_stream(
            self.state(clean_trips(trips)),
            self.mode,
            lambda batch_df, _: self._store(table, self.rows(batch_df)),
            self.warehouse.stream_checkpoint(self.name),
            every,
            state_partitions,
        )

    def read(self) -> DataFrame:
        """Read the latest stored report. The result is empty before the first micro-batch."""
        return self._table().read()

    def _schema(self) -> StructType:
        return self.rows(
            self.state(create_empty_df(self.warehouse.spark, FACT_TRIPS_SCHEMA))
        ).schema

    def _table(self) -> ParquetTable:
        return self.warehouse.live_table(self.name, self._schema())

    def _store(self, table: ParquetTable, df: DataFrame) -> None:
        table.overwrite(df)


@dataclass
class MonthlyLiveReport(LiveReport, ABC):
    """A report partitioned by month, where each micro-batch upserts only the changed groups."""

    mode: ClassVar[str] = "update"

    # Upsert keys. The first is the date or timestamp column that determines the month partition.
    keys: ClassVar[tuple[str, ...]]

    def read(self) -> DataFrame:
        return super().read().drop("month")

    def _table(self) -> DatePartitionedTable:
        schema = StructType([*self._schema(), StructField("month", DATE)])
        return self.warehouse.live_dated_table(self.name, schema, "month")

    def _store(self, table: DatePartitionedTable, df: DataFrame) -> None:
        table.upsert(
            with_columns(df, month=month_start(f"date({self.keys[0]})")), self.keys
        )


@dataclass
class LiveQuality(MonthlyLiveReport):
    """Results of every data quality rule per hourly pickup window."""

    name = "quality_by_hour"
    keys = ("hour_start", "check_name")

    rules: Rules = field(default_factory=standard_rules)
    threshold: float = FAIL_RATIO

    def state(self, fact_df: DataFrame) -> DataFrame:
        return evaluate_rules(
            _with_clock_hour(fact_df), ["hour_start"], self.rules, self.threshold
        )


@dataclass
class LiveDailyRevenue(MonthlyLiveReport):
    """Revenue, fares and tips per day, fleet and pickup zone."""

    name = "revenue_daily"
    keys = DAILY_KEYS

    zones: DataFrame

    def state(self, fact_df: DataFrame) -> DataFrame:
        trips = lookup_zone(add_calendar_columns(fact_df), self.zones, ["zone"])
        return sum_by_group(trips, DAILY_KEYS, REVENUE_MEASURES)


@dataclass
class LiveBoroughDemand(MonthlyLiveReport):
    """Trip count, mean distance and mean duration per pickup borough and hourly window."""

    name = "borough_demand"
    keys = ("hour_start", "pickup_borough")

    zones: DataFrame

    def state(self, fact_df: DataFrame) -> DataFrame:
        return aggregate_demand(_with_clock_hour(fact_df), self.zones, "hour_start")


@dataclass
class LiveRollingMetrics(LiveReport):
    """Per-fleet metrics over sliding windows that start on each calendar date.

    The state has one row per fleet and day, so each trip is aggregated once, not once per window.
    """

    name = "rolling_metrics"

    n_days: int = WINDOW_DAYS

    def state(self, fact_df: DataFrame) -> DataFrame:
        return aggregate_by_fleet_and_date(fact_df)

    def rows(self, state_df: DataFrame) -> DataFrame:
        return aggregate_sliding_windows(state_df, self.n_days)


@dataclass
class LiveSourceGaps(LiveReport):
    """Gaps longer than ``min_seconds`` between a fleet's consecutive pickups.

    Pickups are grouped into time buckets of that length. No such gap fits inside one bucket, so the
    state only needs each bucket's first and last pickup. Late trips can still split or close a gap.
    """

    name = "source_gaps"
    slots_per_stretch: ClassVar[int] = 256

    min_seconds: int = 3600

    def state(self, fact_df: DataFrame) -> DataFrame:
        pickups = with_columns(
            fact_df.filter(KNOWN_FLEET), tick="unix_timestamp(pickup_datetime)"
        )
        group_keys = ["taxi_type", f"tick DIV {self.min_seconds} AS slot"]
        return aggregate(pickups, group_keys, earliest="min(tick)", latest="max(tick)")

    def rows(self, state_df: DataFrame) -> DataFrame:
        # Sort each range of buckets separately. Only its boundary rows enter the fleet-wide sort.
        range_id = f"slot DIV {self.slots_per_stretch}"
        local_window = f"OVER (PARTITION BY taxi_type, {range_id} ORDER BY slot)"
        boundary_window = (
            f"OVER (PARTITION BY taxi_type, if(is_end, NULL, {range_id}) ORDER BY slot)"
        )
        buckets = with_columns(
            state_df,
            before=f"lag(latest) {local_window}",
            is_end=f"lag(slot) {local_window} IS NULL OR lead(slot) {local_window} IS NULL",
        ).filter(f"is_end OR earliest - before > {self.min_seconds}")
        buckets = with_columns(
            buckets, before=f"coalesce(before, lag(latest) {boundary_window})"
        )
        return buckets.filter(f"earliest - before > {self.min_seconds}").selectExpr(
            "taxi_type",
            f"{from_epoch_seconds('before')} AS gap_start",
            f"{from_epoch_seconds('earliest')} AS gap_end",
            "earliest - before AS gap_seconds",
        )


@dataclass
class LiveHourlyEarnings(LiveReport):
    """The approximate median revenue per hour driven for each hour of the day.

    The state is one Greenwald-Khanna sketch per hour, whose rank error stays within
    ``1 / accuracy`` regardless of arrival order or batching.
    """

    name = "earnings_by_hour"

    accuracy: int = 1000

    def state(self, fact_df: DataFrame) -> DataFrame:
        return aggregate(
            add_derived_columns(filter_duration(fact_df)),
            ["pickup_hour"],
            median_revenue_per_hour=f"percentile_approx(revenue_per_hour, 0.5, {self.accuracy})",
            trips_count="count(*)",
        )


@dataclass
class LiveFleetMigration(LiveReport):
    """Fleet migration counts per pickup borough.

    Counts are recomputed from all trip signatures seen so far, so a migration is retracted as soon
    as its signature reappears in the original fleet.
    """

    name = "fleet_migration"

    zones: DataFrame
    migration: Migration = YELLOW_TO_GREEN

    def state(self, fact_df: DataFrame) -> DataFrame:
        return build_cohort_bitmasks(fact_df, self.migration)

    def rows(self, state_df: DataFrame) -> DataFrame:
        return count_migration(
            lookup_zone(state_df, self.zones, ["borough"]), ["pickup_borough"]
        )


def _with_clock_hour(fact_df: DataFrame) -> DataFrame:
    return with_columns(fact_df, hour_start=hour_start("pickup_datetime"))
