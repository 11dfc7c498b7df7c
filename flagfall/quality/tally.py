"""Count rule failures across the fact table incrementally, rescanning only changed partitions.

An hourly check would otherwise scan years of trips to validate the latest day. Each date's counts
are stored with a fingerprint of its files and the rules, so a load, repair, append or rule change
invalidates only the affected dates.
"""

import hashlib
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.expressions import aggregate, with_columns, literal, is_in
from flagfall.quality.rules import Rules, count_failures
from flagfall.sources.folders import DatePartitionedTable, ParquetTable


def count_failures_incrementally(
    fact: DatePartitionedTable, counts_table: ParquetTable, rules: Rules
) -> DataFrame:
    """Refresh stale counts and return each rule's ``total_rows`` and ``failed_rows``.

    Rules must be deterministic and depend only on the row's values.
    """
    versions = {
        day: _partition_fingerprint(day, file_version, rules)
        for day, file_version in fact.file_versions().items()
    }
    is_current = is_in("version", versions.values())
    cached_dates = (
        counts_table.read()
        .filter(is_current)
        .select("pickup_date")
        .distinct()
        .collect()
    )
    if stale_dates := sorted(
        versions.keys() - {row.pickup_date for row in cached_dates}
    ):
        counts = count_failures(fact.read_dates(stale_dates), ["pickup_date"], rules)
        version_entries = ", ".join(
            f"{literal(day)}, {literal(versions[day])}" for day in stale_dates
        )
        counts_table.append(
            with_columns(counts, version=f"map({version_entries})[pickup_date]")
        )

    zero_counts = count_failures(fact.read_dates([]), [], rules)
    # Deduplicate, since concurrent checks may have appended counts for the same date.
    current_counts = counts_table.read().filter(is_current).distinct()
    return aggregate(
        current_counts.select(*zero_counts.columns).union(zero_counts),
        ["check_name"],
        total_rows="sum(total_rows)",
        failed_rows="sum(failed_rows)",
    )


def _partition_fingerprint(day: date, file_version: str, rules: Rules) -> str:
    return hashlib.sha256(
        repr((day, file_version, sorted(rules.items()))).encode()
    ).hexdigest()[:32]
