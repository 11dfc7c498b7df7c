"""Cleaning steps that turn raw trips and the zone file into the fact table and location dimension.

Cleaning never drops or deduplicates rows: trips have no primary key, so identical rows are separate
trips, and invalid rows must remain visible to the data quality checks.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from flagfall.functions.codes import PAYMENTS, RATECODES, VENDORS, code_to_label
from flagfall.functions.expressions import with_columns, literal, alias_exprs, quoted
from flagfall.functions.money import or_zero
from flagfall.operators.filters import filter_dates
from flagfall.schemas import FACT_TRIPS_SCHEMA, RAW_TRIPS_SCHEMA, ZONES_SCHEMA

# Earlier pickups come from meters with an incorrect clock and are not loaded.
MIN_PICKUP_DATE = date(2024, 1, 1)

# Placeholder for a missing name in the zone file.
MISSING_TEXT = "N/A"

_INTEGER_DEFAULTS = {
    name: f"coalesce(try_cast({name} AS BIGINT), 0L)"
    for name in ("pickup_location_id", "dropoff_location_id", "passenger_count")
}

# airport_fee is excluded because null means that the fleet has no such charge.
_MEASURE_DEFAULTS = {
    name: or_zero(name)
    for name in (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "extra",
        "mta_tax",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
    )
}

_TRIP_TYPE_EXPR = "string(try_cast(trip_type AS DECIMAL(38, 1)))"


def clean_zones(raw_zones: DataFrame) -> DataFrame:
    """Rename the zone file's four columns by position and replace missing names with ``''``."""
    id_col, *text_cols = map(quoted, raw_zones.columns)
    text_exprs = [
        f"coalesce(nullif({name}, {literal(MISSING_TEXT)}), '')" for name in text_cols
    ]
    columns = zip(ZONES_SCHEMA.names, [f"bigint({id_col})", *text_exprs], strict=True)
    return raw_zones.selectExpr(*alias_exprs(dict(columns)))


def project_fact_columns(raw: DataFrame) -> DataFrame:
    """Select the source columns needed to build the fact table."""
    return raw.select(*RAW_TRIPS_SCHEMA.names)


def decode_vendor(df: DataFrame, labels: Mapping[int, str] = VENDORS) -> DataFrame:
    """Replace the code in ``vendor_id`` with the meter vendor's name."""
    return with_columns(df, vendor_id=code_to_label("vendor_id", labels))


def decode_payment(df: DataFrame, labels: Mapping[int, str] = PAYMENTS) -> DataFrame:
    """Replace the code in ``payment_type`` with the payment method's name."""
    return with_columns(df, payment_type=code_to_label("payment_type", labels))


def decode_ratecode(df: DataFrame, labels: Mapping[int, str] = RATECODES) -> DataFrame:
    """Replace ``ratecode_id`` with a ``ratecode`` column containing the tariff name."""
    decoded = with_columns(df, ratecode_id=code_to_label("ratecode_id", labels))
    return decoded.withColumnRenamed("ratecode_id", "ratecode")


def default_integers(df: DataFrame) -> DataFrame:
    """Cast location IDs and the passenger count to integers, defaulting to 0."""
    return with_columns(df, **_INTEGER_DEFAULTS)


def default_measures(df: DataFrame) -> DataFrame:
    """Fill missing distances and charges with 0, except for the airport fee."""
    return with_columns(df, **_MEASURE_DEFAULTS)


def normalize_trip_type(df: DataFrame) -> DataFrame:
    """Format ``trip_type`` as a string with one decimal place, or null if it is not numeric."""
    return with_columns(df, trip_type=_TRIP_TYPE_EXPR)


def build_fact(raw: DataFrame) -> DataFrame:
    """Apply every cleaning step in one projection, and add ``pickup_date``."""
    column_exprs = {
        **_MEASURE_DEFAULTS,
        **_INTEGER_DEFAULTS,
        "vendor_id": code_to_label("vendor_id", VENDORS),
        "payment_type": code_to_label("payment_type", PAYMENTS),
        "ratecode": code_to_label("ratecode_id", RATECODES),
        "trip_type": _TRIP_TYPE_EXPR,
        "pickup_date": "date(pickup_datetime)",
    }
    return raw.selectExpr(
        *alias_exprs(
            {name: column_exprs.get(name, name) for name in FACT_TRIPS_SCHEMA.names}
        )
    )


def filter_loadable_trips(raw: DataFrame, floor: date = MIN_PICKUP_DATE) -> DataFrame:
    """Keep the raw trips eligible for loading: those picked up on or after ``floor``."""
    return filter_dates(raw, start=floor)


def clean_trips(raw: DataFrame, floor: date = MIN_PICKUP_DATE) -> DataFrame:
    """Return the fact rows that a full load of the source would produce."""
    return build_fact(filter_loadable_trips(raw, floor))
