"""Raw trip sources that let daily jobs list pickup dates and read selected dates."""

from collections.abc import Iterable
from datetime import date
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, Row, SparkSession

from flagfall.functions.expressions import aggregate, with_columns, is_in
from flagfall.operators.aggregates import daily_counts, collect_pickup_dates
from flagfall.operators.filters import filter_dates, filter_days
from flagfall.operators.sizing import checkpoint_df
from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.sources.folders import DatePartitionedTable

_FILE_PATH_COLUMN = "_metadata.file_path"


@runtime_checkable
class TripSource(Protocol):
    """A source of raw trips that can be queried by pickup date."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def dates(self, since: date | None = None) -> list[date]:
        """Return the distinct pickup dates in ascending order."""

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the rows for the given pickup dates."""


RawTripsInput = DataFrame | TripSource


def as_trip_source(source: RawTripsInput) -> TripSource:
    """Wrap a DataFrame as a ``TripSource``, or return an existing source unchanged."""
    return DataFrameTripSource(source) if isinstance(source, DataFrame) else source


class RawTable(DatePartitionedTable):
    """Raw trips partitioned by pickup date, so the cost per day does not grow with the history.

    The date is stored only in the partition path. Trips with a null pickup time have their own
    partition.
    """

    DATE_COLUMN = "pickup_date"

    def __init__(self, spark: SparkSession, path: str, required: bool = False):
        super().__init__(spark, path, RAW_TRIPS_SCHEMA, self.DATE_COLUMN, required)

    def _with_date(self, df: DataFrame) -> DataFrame:
        return with_columns(
            self._conformed(df), **{self.column: "date(pickup_datetime)"}
        )


class DataFrameTripSource:
    """A trip source backed by any DataFrame. Pickup dates are scanned once and cached for the job.

    For multi-file inputs, the same scan records each file's min and max date, so that reads of
    specific dates can skip the other files.
    """

    def __init__(self, trips: DataFrame):
        self._trips = trips
        self._known_since: date | None = None
        self._dates: list[date] = []
        self._files: list[Row] = []

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._trips

    def dates(self, since: date | None = None) -> list[date]:
        """Return the distinct pickup dates. The ``since`` filter is pushed down to databases."""
        start_date = since or date.min
        if self._known_since is None or start_date < self._known_since:
            self._dates, self._files = _collect_dates_and_file_ranges(
                filter_dates(self._trips, since)
            )
            self._known_since = start_date
        return [day for day in self._dates if day >= start_date]

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the rows for the given pickup dates. The filter is pushed down to databases."""
        days = sorted(dates)
        trips = filter_days(self._trips, days)
        if not (days and self._files and days[0] >= self._known_since):
            return trips
        # Spark ignores Parquet statistics for TIMESTAMP_NTZ columns, but can prune files by path.
        paths = [
            f.path
            for f in self._files
            if f.first_date <= days[-1] and f.last_date >= days[0]
        ]
        return trips.filter(is_in(_FILE_PATH_COLUMN, paths))


def _collect_dates_and_file_ranges(trips: DataFrame) -> tuple[list[date], list[Row]]:
    """Collect the pickup dates and, if files can be pruned, each file's path and date range."""
    if not _is_multi_file_scan(trips):
        return collect_pickup_dates(trips), []
    daily_file_counts = checkpoint_df(
        daily_counts(trips, [f"{_FILE_PATH_COLUMN} AS path"])
    )
    file_ranges = aggregate(
        daily_file_counts,
        ["path"],
        first_date="min(pickup_date)",
        last_date="max(pickup_date)",
    )
    return collect_pickup_dates(daily_file_counts), file_ranges.collect()


def _is_multi_file_scan(trips: DataFrame) -> bool:
    """Return whether the plan only filters and projects a multi-file scan, so pruning is safe."""
    plan = trips._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Filter", "Project"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and "_metadata" not in [*trips.columns, *plan.relation().schema().fieldNames()]
        and len(trips._jdf.inputFiles()) > 1
    )
