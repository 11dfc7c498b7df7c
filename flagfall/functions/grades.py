"""Map data quality metrics to ``OK``, ``WARNING`` and ``FAIL`` statuses."""

from flagfall.functions.expressions import literal

# A rule fails when more than this fraction of rows violates it.
FAIL_RATIO = 0.01

# Maximum days the fact table can lag the source for the OK and WARNING statuses.
LAG_OK_DAYS = 1
LAG_WARNING_DAYS = 7


def rule_status(fail_ratio: str, threshold: float = FAIL_RATIO) -> str:
    """Map a failure ratio to ``OK`` if zero, ``FAIL`` if above ``threshold``, else ``WARNING``."""
    return _threshold_status(fail_ratio, 0, threshold)


def lag_status(
    lag_days: str, ok_days: int = LAG_OK_DAYS, warn_days: int = LAG_WARNING_DAYS
) -> str:
    """Map a lag in days to a status, or to null if the lag is null."""
    return _threshold_status(lag_days, ok_days, warn_days)


def _threshold_status(value: str, max_ok: float, max_warning: float) -> str:
    return (
        f"CASE WHEN {value} <= {literal(max_ok)} THEN 'OK'"
        f" WHEN {value} <= {literal(max_warning)} THEN 'WARNING'"
        f" WHEN {value} IS NOT NULL THEN 'FAIL' END"
    )
