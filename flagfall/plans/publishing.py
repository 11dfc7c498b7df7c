"""Refresh the dashboard tables."""

from collections.abc import Collection, Sequence

from flagfall.operators.quantiles import QuantileMethod
from flagfall.operators.sizing import Snapshot, create_snapshot
from flagfall.reports.dashboard import TABLES, get_report_groups
from flagfall.reports.migration import YELLOW_TO_GREEN, Migration
from flagfall.session import side_by_side
from flagfall.sources.warehouse import Warehouse


def publish_reports(
    warehouse: Warehouse,
    table_names: Collection[str] = TABLES,
    method: QuantileMethod = "exact",
    migration: Migration = YELLOW_TO_GREEN,
) -> dict[str, int]:
    """Overwrite the dashboard tables and return the row count of each.

    The fact table's files are listed once, so all reports read a consistent snapshot even while
    new dates are being loaded. No table is written until every report has been computed.
    """
    if unknown := set(table_names) - set(TABLES):
        raise ValueError(f"No such dashboard tables: {sorted(unknown)}")
    spark = warehouse.spark
    fact = warehouse.fact.read()
    zones = warehouse.zones.read()
    builders = get_report_groups(migration)

    def compute_group(group: Sequence[str]) -> dict[str, Snapshot]:
        tables = zip(group, builders[group](fact, zones, method), strict=True)
        return {
            name: create_snapshot(df, rows="count(*)")
            for name, df in tables
            if name in table_names
        }

    required_groups = [
        group for group in builders if not set(group).isdisjoint(table_names)
    ]
    group_results = side_by_side(spark, compute_group, required_groups)
    reports = {
        name: report for result in group_results for name, report in result.items()
    }
    side_by_side(
        spark,
        lambda name: warehouse.report(name).overwrite(reports[name].rows),
        reports,
    )
    return {name: report.figures["rows"] for name, report in reports.items()}
