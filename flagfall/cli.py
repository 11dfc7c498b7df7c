"""Run a trip warehouse job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flagfall.catalog import QUERIES
from flagfall.functions.calendar import to_utc
from flagfall.functions.grades import FAIL_RATIO
from flagfall.operators.fleets import FLEET_RENAMES
from flagfall.operators.ordering import SAMPLE_ROWS
from flagfall.plans import (
    corrections,
    cycle,
    ingestion,
    ledgers,
    loading,
    monitoring,
    publishing,
)
from flagfall.quality.rules import RULES
from flagfall.reports.dashboard import TABLES
from flagfall.reports.migration import YELLOW_TO_GREEN, Migration
from flagfall.reports.progress import get_stored_load_status
from flagfall.reports.windows import WINDOW_DAYS
from flagfall.schemas import RAW_TRIPS_SCHEMA
from flagfall.session import build_session
from flagfall.sources import sinks
from flagfall.sources.folders import TARGET_FILE_BYTES
from flagfall.sources.locations import Location
from flagfall.sources.staging import append_staging_to_database
from flagfall.sources.tables import Table, open_table
from flagfall.sources.trip_source import DataFrameTripSource, TripSource
from flagfall.sources.warehouse import Warehouse
from flagfall.streaming import reports as live
from flagfall.streaming.loading import stream_fleet_files, stream_load_fact
from flagfall.streaming.runner import read_landing, watch_landing

MAX_PRINTED_ROWS = 200


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key.strip(), value.strip()


def _options_file(path: str) -> dict[str, str]:
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return dict(
        _key_and_value(line) for line in lines if line and not line.startswith("#")
    )


def _migration(text: str) -> Migration:
    try:
        (from_fleet, start), (to_fleet, end) = (
            cohort.split(":") for cohort in text.split(",")
        )
        months = [
            int(f"{datetime.strptime(month, '%Y-%m'):%Y%m}") for month in (start, end)
        ]
    except ValueError:
        raise argparse.ArgumentTypeError(
            "expected FLEET:YYYY-MM,FLEET:YYYY-MM"
        ) from None
    return Migration(from_fleet, to_fleet, *months)


LIVE_REPORTS: dict[str, Callable[[Warehouse, Migration], live.LiveReport]] = {
    live.LiveQuality.name: lambda w, _: live.LiveQuality(w),
    live.LiveRollingMetrics.name: lambda w, _: live.LiveRollingMetrics(w),
    live.LiveSourceGaps.name: lambda w, _: live.LiveSourceGaps(w),
    live.LiveHourlyEarnings.name: lambda w, _: live.LiveHourlyEarnings(w),
    live.LiveDailyRevenue.name: lambda w, _: live.LiveDailyRevenue(w, w.zones.read()),
    live.LiveBoroughDemand.name: lambda w, _: live.LiveBoroughDemand(w, w.zones.read()),
    live.LiveFleetMigration.name: lambda w, m: live.LiveFleetMigration(
        w, w.zones.read(), m
    ),
}

LEDGERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "staging": ledgers.staging_ledger,
    "raw": lambda w: ledgers.summarize_raw_trips(w.raw.read()).orderBy(
        "pickup_date", "taxi_type"
    ),
    "fact": lambda w: ledgers.summarize_fact_by_date(w.fact.read()).orderBy(
        "pickup_date"
    ),
    "cycles": lambda w: ledgers.summarize_cycles(w).orderBy("cycle_no"),
}

OPTIONS = {
    "--warehouse": dict(
        required=True, dest="warehouse_path", help="the warehouse folder"
    ),
    "--source": dict(required=True, help="raw trips: a folder, or jdbc:...#table"),
    "--target": dict(required=True, help="a folder, or jdbc:...#table"),
    "--jdbc-options": dict(
        type=_options_file, help="a file of NAME=VALUE lines for the source"
    ),
    "--target-options": dict(
        type=_options_file, help="a file of NAME=VALUE lines for the target"
    ),
    "--input": dict(required=True, help="the file or folder to read"),
    "--output": dict(help="a new folder for the result; without one it is printed"),
    "--day": dict(required=True, type=date.fromisoformat, help="a pickup date"),
    "--max-days": dict(type=int, help="load no more days than this"),
    "--by-content": dict(
        action="store_true", help="compare checksums as well as row counts"
    ),
    "--conf": dict(
        type=_key_and_value, action="append", default=[], help="a Spark NAME=VALUE"
    ),
    "--rows": dict(type=int, default=SAMPLE_ROWS, help="copy no more rows than this"),
    "--target-bytes": dict(
        type=int, default=TARGET_FILE_BYTES, help="the file size to aim for"
    ),
    "--rule": dict(
        type=_key_and_value, action="append", default=[], help="add NAME=CONDITION"
    ),
    "--threshold": dict(
        type=float, default=FAIL_RATIO, help="share of bad rows that fails a rule"
    ),
    "--full-scan": dict(
        action="store_true", help="also recount the dates that did not change"
    ),
    "--run-at": dict(
        type=datetime.fromisoformat, help="the run's time in UTC; by default now"
    ),
    "--window-days": dict(
        type=int, default=WINDOW_DAYS, help="days after the window's first"
    ),
    "--anchor": dict(type=date.fromisoformat, help="the window's first day"),
    "--method": dict(
        choices=["exact", "approx"], default="exact", help="how to take medians"
    ),
    "--only": dict(
        nargs="+", choices=TABLES, default=TABLES, help="refresh just these tables"
    ),
    "--every": dict(help="keep running at an interval such as '1 minute'"),
    "--files-per-batch": dict(type=int, help="take no more files at a time than this"),
    "--state-partitions": dict(
        type=int, help="of a new stream; by default the shuffle partitions"
    ),
    "--migration": dict(
        type=_migration,
        default=YELLOW_TO_GREEN,
        help="by default yellow:2024-01,green:2024-07",
    ),
    "--database": dict(required=True, help="a jdbc:... address"),
    "--kind": dict(
        required=True, choices=["restated", "late"], help="what the delivery holds"
    ),
    "--delivery": dict(required=True, help="a name by which a retry is recognised"),
    "statement": dict(help="the query's text"),
    "step": dict(choices=LEDGERS),
    "report": dict(choices=LIVE_REPORTS),
    "query": dict(choices=QUERIES, metavar="query", help="a name from list-queries"),
}


class Call(argparse.Namespace):
    """Parsed command options, with accessors for the tables they reference."""

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created lazily on first access."""
        return build_session(settings=dict(self.conf))

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse at the ``--warehouse`` path."""
        return Warehouse(self.spark, self.warehouse_path)

    @property
    def source_table(self) -> Table:
        """The raw trips table specified by ``--source``."""
        return open_table(self.spark, self.source, RAW_TRIPS_SCHEMA, self.jdbc_options)

    @property
    def raw(self) -> TripSource:
        """The raw trip source, using the table's date partitions if it has them."""
        table = self.source_table
        return (
            table
            if isinstance(table, TripSource)
            else DataFrameTripSource(table.read())
        )

    @property
    def revenue_report(self) -> corrections.DailyRevenueReport:
        """The daily revenue report that correction batches are merged into."""
        return corrections.DailyRevenueReport(
            self.warehouse, self.warehouse.zones.read()
        )

    @property
    def arriving_trips(self) -> DataFrame:
        """A streaming DataFrame of raw trips from the input landing directory."""
        return read_landing(
            self.spark, self.input, files_per_batch=self.files_per_batch
        )

    def deliver(self, result: DataFrame) -> None:
        """Write the result to ``--output`` as Parquet if set; otherwise print its first rows."""
        if self.output:
            result.write.parquet(self.output)
        else:
            result.show(MAX_PRINTED_ROWS, truncate=False)


def build(call: Call) -> None:
    """Stage, load, validate and summarise a directory of monthly files and the zone file."""
    ingestion.build_warehouse(call.input, call.warehouse, run_at=call.run_at)


def stage(call: Call) -> None:
    """Stage new monthly files from a directory and add them to the combined raw table."""
    ingestion.stage_folder(call.input, call.warehouse)


def stage_database(call: Call) -> None:
    """Append a directory's monthly files to each fleet's JDBC table. Reruns create duplicates."""
    manifest = ingestion.find_trip_files(Location(call.spark, call.input))
    append_staging_to_database(call.spark, manifest, call.database, call.target_options)


def load_zones(call: Call) -> None:
    """Overwrite the location dimension from a zone CSV file."""
    ingestion.load_zone_file(call.input, call.warehouse)


def backfill(call: Call) -> None:
    """Backfill the fact table with all source dates."""
    loading.backfill_fact_trips(call.raw, call.warehouse.fact)


def load_next_day(call: Call) -> None:
    """Load the first source date after the latest loaded date."""
    loading.load_next_day(call.raw, call.warehouse.fact)


def load_day(call: Call) -> None:
    """Load or reload one date."""
    loading.load_day(call.raw, call.warehouse.fact, call.day)


def catch_up(call: Call) -> None:
    """Load the pending dates in order."""
    loading.load_pending(call.raw, call.warehouse.fact, call.max_days)


def status(call: Call) -> None:
    """Print the latest loaded date, next date to load, backlog and lag."""
    get_stored_load_status(call.raw, call.warehouse.fact).show()


def ledger(call: Call) -> None:
    """Summarise a pipeline step's output for reconciliation with the previous step."""
    call.deliver(LEDGERS[call.step](call.warehouse))


def check(call: Call) -> None:
    """Run the data quality and freshness checks and append the results to the log."""
    rules = {**RULES, **dict(call.rule)}
    monitoring.run_quality_checks(
        call.raw,
        call.warehouse,
        rules,
        call.threshold,
        call.run_at,
        full_scan=call.full_scan,
    )


def metrics(call: Call) -> None:
    """Compute window metrics per fleet and add them to the summary table."""
    computed_at = to_utc(call.run_at).date()
    monitoring.run_window_metrics(
        call.raw, call.warehouse, call.window_days, call.anchor, computed_at
    )


def daily_cycle(call: Call) -> None:
    """Load the next date, run quality checks on the table and summarise the loaded date."""
    cycle.run_daily_cycle(call.raw, call.warehouse, call.run_at)


def restate(call: Call) -> None:
    """Overwrite the date partitions present in a batch of corrected trips."""
    corrections.replace_restated_days(call.raw.read(), call.warehouse.fact)


def repair(call: Call) -> None:
    """Reload the date partitions that differ from the source."""
    corrections.repair_late_days(call.raw, call.warehouse.fact, call.by_content)


def compact(call: Call) -> None:
    """Compact small files left in the fact table by streaming writes. Stop the stream first."""
    call.warehouse.fact.compact(call.target_bytes)


def rebuild_revenue(call: Call) -> None:
    """Rebuild the incremental daily revenue report from the fact table."""
    call.revenue_report.rebuild(call.warehouse.fact.read())


def merge_revenue(call: Call) -> None:
    """Merge a batch of restated days or late-arriving trips into the daily revenue report."""
    report = call.revenue_report
    merge_batch = report.restate if call.kind == "restated" else report.add_late
    merge_batch(call.raw.read(), call.delivery)


def quarantine(call: Call) -> None:
    """Split the fact table's trips into valid and quarantine tables."""
    monitoring.quarantine_bad_trips(call.warehouse.fact.read(), call.warehouse)


def publish(call: Call) -> None:
    """Refresh the dashboard tables."""
    publishing.publish_reports(call.warehouse, call.only, call.method, call.migration)


def copy_sample(call: Call) -> None:
    """Overwrite the target table with a sample of the raw trips."""
    target = open_table(call.spark, call.target, RAW_TRIPS_SCHEMA, call.target_options)
    sinks.copy_sample(call.source_table, target, call.rows)


def stream_files(call: Call) -> None:
    """Stream files from the input's yellow and green landing directories into the raw table."""
    fleet_streams = {
        fleet: watch_landing(call.spark, f"{call.input}/{fleet}", call.files_per_batch)
        for fleet in FLEET_RENAMES
    }
    stream_fleet_files(
        fleet_streams, call.warehouse, every=call.every
    ).awaitTermination()


def stream_fact(call: Call) -> None:
    """Stream raw trips from a landing directory, clean them and load them into the fact table."""
    stream_load_fact(call.arriving_trips, call.warehouse, call.every).awaitTermination()


def stream_report(call: Call) -> None:
    """Update a streaming report from the raw trip files in a landing directory."""
    report = LIVE_REPORTS[call.report](call.warehouse, call.migration)
    report.start(
        call.arriving_trips, call.every, call.state_partitions
    ).awaitTermination()


def list_queries(call: Call) -> None:
    """Print the name and description of each query available to the query command."""
    for name, query_fn in QUERIES.items():
        print(f"{name:<35}{query_fn.__doc__.replace('``', '')}")


def query(call: Call) -> None:
    """Run a report, audit or model directly on a dataset directory."""
    query_fn = QUERIES[call.query]
    options = {} if call.migration == YELLOW_TO_GREEN else {"cohorts": call.migration}
    if options.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{call.query} takes no --migration")
    call.deliver(query_fn(call.spark, call.input, **options))


def sql(call: Call) -> None:
    """Run a Spark SQL query on fact_trips, dim_location and the other warehouse tables."""
    call.warehouse.register_views()
    call.deliver(call.spark.sql(call.statement))


_FILE_OPTIONS = ("--input", "--warehouse")
_JDBC_SOURCE_OPTIONS = ("--source", "--jdbc-options", "--warehouse")
_STREAMING_OPTIONS = (*_FILE_OPTIONS, "--every", "--files-per-batch")

COMMANDS: dict[Callable[[Call], None], Sequence[str]] = {
    build: (*_FILE_OPTIONS, "--run-at"),
    stage: _FILE_OPTIONS,
    stage_database: ("--input", "--database", "--target-options"),
    load_zones: _FILE_OPTIONS,
    backfill: _JDBC_SOURCE_OPTIONS,
    load_next_day: _JDBC_SOURCE_OPTIONS,
    load_day: (*_JDBC_SOURCE_OPTIONS, "--day"),
    catch_up: (*_JDBC_SOURCE_OPTIONS, "--max-days"),
    status: _JDBC_SOURCE_OPTIONS,
    ledger: ("step", "--warehouse", "--output"),
    check: (*_JDBC_SOURCE_OPTIONS, "--rule", "--threshold", "--run-at", "--full-scan"),
    metrics: (*_JDBC_SOURCE_OPTIONS, "--window-days", "--anchor", "--run-at"),
    daily_cycle: (*_JDBC_SOURCE_OPTIONS, "--run-at"),
    restate: _JDBC_SOURCE_OPTIONS,
    repair: (*_JDBC_SOURCE_OPTIONS, "--by-content"),
    compact: ("--warehouse", "--target-bytes"),
    rebuild_revenue: ("--warehouse",),
    merge_revenue: (*_JDBC_SOURCE_OPTIONS, "--kind", "--delivery"),
    quarantine: ("--warehouse",),
    publish: ("--warehouse", "--only", "--method", "--migration"),
    copy_sample: (
        "--source",
        "--jdbc-options",
        "--target",
        "--target-options",
        "--rows",
    ),
    stream_files: _STREAMING_OPTIONS,
    stream_fact: _STREAMING_OPTIONS,
    stream_report: ("report", *_STREAMING_OPTIONS, "--state-partitions", "--migration"),
    list_queries: (),
    query: ("query", "--input", "--output", "--migration"),
    sql: ("statement", "--warehouse", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job function's name and docstring."""
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for option in (*options, "--conf"):
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    call = build_parser().parse_args(argv, Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    call.command(call)
