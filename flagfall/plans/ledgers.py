"""Summaries of job output, for reconciling each pipeline stage with the previous one."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns, literal
from flagfall.functions.money import money_total, or_zero
from flagfall.operators.aggregates import daily_counts
from flagfall.operators.fleets import FLEET_RENAMES, ColumnMappings
from flagfall.operators.frames import create_empty_df, union_by_name
from flagfall.operators.sizing import checkpoint_df
from flagfall.plans.ingestion import staging_table_of
from flagfall.plans.loading import LoadRun
from flagfall.quality.checks import LAG_CHECK
from flagfall.schemas import DATE, DOUBLE, INT, TIMESTAMP_NTZ, LONG, TEXT, make_schema
from flagfall.sources.folders import DatePartitionedTable
from flagfall.sources.warehouse import Warehouse

_STAGED_SCHEMA = make_schema(
    staging_table=TEXT,
    file_month=DATE,
    run_no=INT,
    pickup_datetime=TIMESTAMP_NTZ,
    total_amount=DOUBLE,
)


def staging_ledger(
    warehouse: Warehouse, renames: ColumnMappings = FLEET_RENAMES
) -> DataFrame:
    """Return row counts, pickup range and revenue per staging table, run and ``file_month`` (if set)."""
    staged_dfs = [create_empty_df(warehouse.spark, _STAGED_SCHEMA)]
    for fleet, column_mapping in renames.items():
        staging = warehouse.staging(staging_table_of(fleet))
        if staging.runs():
            renamed_df = staging.read().withColumnsRenamed(dict(column_mapping))
            staged_dfs.append(
                with_columns(renamed_df, staging_table=literal(staging.folder.name))
            )
    return aggregate(
        union_by_name(staged_dfs),
        ["staging_table", "file_month", "run_no"],
        row_count="count(*)",
        null_pickups="count_if(pickup_datetime IS NULL)",
        first_pickup="min(pickup_datetime)",
        last_pickup="max(pickup_datetime)",
        total_revenue=money_total(or_zero("total_amount")),
    )


def summarize_raw_trips(raw: DataFrame) -> DataFrame:
    """Return row count, non-null counts of fleet-specific columns and revenue per fleet and pickup date."""
    return aggregate(
        raw,
        ["taxi_type", "date(pickup_datetime) AS pickup_date"],
        row_count="count(*)",
        with_airport_fee="count(airport_fee)",
        with_trip_type="count(trip_type)",
        total_revenue=money_total(or_zero("total_amount")),
    )


def summarize_fact_by_date(
    fact: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return trip count, missing pickup zone count and revenue by pickup date and ``extra_keys``."""
    return aggregate(
        fact,
        ["pickup_date", *extra_keys],
        trips_count="count(*)",
        missing_pickup_zones="count_if(pickup_location_id = 0)",
        total_revenue=money_total("total_amount"),
    )


def summarize_daily_load(run: LoadRun, table: DatePartitionedTable) -> DataFrame:
    """Summarize a daily load and the table's current row count. Empty if nothing was loaded."""
    day_expr = f"date({literal(max(run.days, default=None))})"
    return aggregate(
        table.read(),
        [],
        cursor_date=f"date({literal(run.cursor)})",
        loaded_day=day_expr,
        day_rows=f"count_if(pickup_date = {day_expr})",
        table_rows="count(*)",
        day_revenue=money_total(f"if(pickup_date = {day_expr}, total_amount, 0D)"),
    ).filter("loaded_day IS NOT NULL")


class ChangeTracker:
    """Snapshots the fact table's row counts per date for comparison after jobs have run."""

    def __init__(self, table: DatePartitionedTable):
        self._table = table
        self._before = checkpoint_df(daily_counts(table.read()))

    def compare(self) -> DataFrame:
        """Return the current :func:`summarize_fact_by_date` with ``rows_before`` and ``rows_after``."""
        joined_df = summarize_fact_by_date(self._table.read()).join(
            self._before, "pickup_date", "left"
        )
        return joined_df.selectExpr(
            "pickup_date",
            "coalesce(row_count, 0) AS rows_before",
            "trips_count AS rows_after",
            "missing_pickup_zones",
            "total_revenue",
        )


def summarize_compaction(
    table: DatePartitionedTable, usage_before: Mapping[date, tuple[int, int]]
) -> DataFrame:
    """Return each date's trip count, revenue, pre-compaction ``file_usage`` and current file count."""
    usage_after = table.file_usage()
    file_stats = [
        (day, *usage, usage_after[day][0]) for day, usage in usage_before.items()
    ]
    schema = make_schema(
        pickup_date=DATE, files_before=LONG, bytes_before=LONG, files_after=LONG
    )
    daily_df = summarize_fact_by_date(table.read()).drop("missing_pickup_zones")
    return daily_df.join(table.spark.createDataFrame(file_stats, schema), "pickup_date")


def summarize_cycles(warehouse: Warehouse) -> DataFrame:
    """Return the table size, lag, revenue and non-``OK`` rule count logged by each completed cycle."""
    is_lag = f"check_name = {literal(LAG_CHECK)}"
    checks_df = aggregate(
        warehouse.quality_log.read(),
        ["checked_at AS started_at"],
        table_rows=f"max(total_rows) FILTER (WHERE NOT {is_lag})",
        lag_days=f"int(max(failed_rows) FILTER (WHERE {is_lag}))",
        checks_not_ok=f"int(count_if(NOT {is_lag} AND status != 'OK'))",
    )
    metrics_df = aggregate(
        # Deduplicate, since a manual metrics run on the same day repeats the cycle's rows.
        warehouse.metrics.read().dropDuplicates(
            ["computed_at", "window_start", "taxi_type"]
        ),
        ["window_start AS loaded_day", "computed_at"],
        window_revenue=money_total("avg_trip_amount * trips_count"),
    )
    cycles_df = with_columns(warehouse.cycle_log.read(), computed_at="date(started_at)")
    joined_df = cycles_df.join(checks_df, "started_at").join(
        metrics_df, ["loaded_day", "computed_at"]
    )
    return joined_df.select(
        "loaded_day",
        "cycle_no",
        "table_rows",
        "lag_days",
        "window_revenue",
        "checks_not_ok",
    )
