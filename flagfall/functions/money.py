"""Arithmetic on dollar amounts stored as doubles."""

# Itemised charges that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "tip_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def or_zero(amount: str) -> str:
    """Replace a null or NaN amount with 0."""
    return f"coalesce(nanvl({amount}, 0D), 0D)"


def to_cents(amount: str) -> str:
    """Convert a dollar amount to integer cents, rounding half away from zero."""
    return f"try_cast(({amount}) * 100 + signum({amount}) / 2 AS BIGINT)"


def deterministic_sum(amount: str, window: str = "") -> str:
    """Sum amounts deterministically to the cent, regardless of task completion order.

    Doubles sum whole cents exactly up to about 90 trillion dollars and are much cheaper than
    decimals. Sub-cent remainders are summed separately to preserve precision.
    """
    cents = f"({amount}) * 100D"
    whole = f"sum(rint({cents})) {window}"
    remainder = f"sum({cents} - rint({cents})) {window}"
    return f"(({whole} + nanvl({remainder}, 0D)) / 100)"


def round_to_cents(amount: str) -> str:
    """Round a dollar amount to two decimal places, replacing null with 0."""
    return f"coalesce(round({amount}, 2), 0D)"


def money_total(amount: str) -> str:
    """Sum amounts and round to the cent, returning 0 if there are no non-null values."""
    return round_to_cents(deterministic_sum(amount))


# total_amount minus the sum of the itemised charges.
BILLING_DISCREPANCY = (
    f"({or_zero('total_amount')} - ({' + '.join(map(or_zero, CHARGES))}))"
)
