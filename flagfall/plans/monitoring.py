"""Fact table monitoring jobs: quality checks, window metrics and quarantine."""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from flagfall.functions.calendar import to_utc
from flagfall.functions.expressions import any_of, is_in
from flagfall.functions.grades import FAIL_RATIO
from flagfall.operators.sizing import checkpoint_df
from flagfall.quality.checks import to_log_rows, summarize_quality, source_target_lag
from flagfall.quality.rules import RULES, Rules, count_failures, with_broken_rules
from flagfall.quality.tally import count_failures_incrementally
from flagfall.reports.windows import WINDOW_DAYS, window_metrics
from flagfall.sources.sinks import append_metrics_summary, append_quality_log
from flagfall.sources.trip_source import RawTripsInput
from flagfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class QualityRun(NamedTuple):
    """The number of rules that were not ``OK`` in a run, and the total evaluated."""

    rules_not_ok: int
    rules: int


def run_quality_checks(
    raw: RawTripsInput,
    warehouse: Warehouse,
    rules: Rules = RULES,
    threshold: float = FAIL_RATIO,
    checked_at: datetime | None = None,
    receipt: str | None = None,
    full_scan: bool = False,
) -> QualityRun:
    """Run the hourly rule and source lag checks, and append the results to the quality log.

    A ``FAIL`` is only recorded. It neither stops the job nor removes trips. Results cover the
    whole table, but only changed dates are rescanned. Set ``full_scan`` if a rule depends on
    anything outside its row, such as the current date.
    """
    checked_at = to_utc(checked_at)
    if full_scan:
        counts_df = count_failures(warehouse.fact.read(), [], rules)
    else:
        counts_df = count_failures_incrementally(
            warehouse.fact, warehouse.rule_tally, rules
        )
    rule_results_df = to_log_rows(counts_df, threshold, checked_at)
    lag_df = source_target_lag(raw, warehouse.fact.read_latest(), checked_at=checked_at)
    results_df = checkpoint_df(rule_results_df.unionByName(lag_df))
    append_quality_log(results_df, warehouse.quality_log, receipt)
    run = QualityRun(
        *summarize_quality(results_df.filter(is_in("check_name", rules))).first()
    )
    log.log(
        logging.WARNING if run.rules_not_ok else logging.INFO,
        "%d of %d rules not OK",
        *run,
    )
    return run


def run_window_metrics(
    raw: RawTripsInput,
    warehouse: Warehouse,
    n_days: int = WINDOW_DAYS,
    anchor: date | None = None,
    computed_at: date | None = None,
    receipt: str | None = None,
) -> None:
    """Append each fleet's metrics for the current window to the summary table. Runs daily."""
    fact = warehouse.fact.read() if anchor else warehouse.fact.read_latest()
    metrics_df = window_metrics(raw, fact, n_days, anchor, computed_at)
    append_metrics_summary(metrics_df, warehouse.metrics, receipt)


def quarantine_bad_trips(
    fact: DataFrame, warehouse: Warehouse, rules: Rules = RULES
) -> None:
    """Overwrite the valid (``sound``) and quarantine tables, writing each trip to exactly one."""
    is_invalid = f"{any_of(*rules.values())} IS TRUE"
    warehouse.sound.overwrite(fact.filter(f"NOT ({is_invalid})"))
    warehouse.quarantine.overwrite(with_broken_rules(fact.filter(is_invalid), rules))
