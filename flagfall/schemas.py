"""Table schemas. Columns are always resolved by name."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()

# Meters record local wall-clock time, which is never converted between time zones.
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_COMMON_TRIP_FIELDS = {
    "taxi_type": TEXT,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "trip_distance": DOUBLE,
    "fare_amount": DOUBLE,
    "tip_amount": DOUBLE,
    "total_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "congestion_surcharge": DOUBLE,
    "airport_fee": DOUBLE,
}

RAW_TRIPS_SCHEMA = make_schema(
    **_COMMON_TRIP_FIELDS,
    vendor_id=LONG,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    passenger_count=LONG,
    payment_type=LONG,
    ratecode_id=LONG,
    trip_type=DOUBLE,
)

FACT_TRIPS_SCHEMA = make_schema(
    **_COMMON_TRIP_FIELDS,
    vendor_id=TEXT,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    passenger_count=LONG,
    payment_type=TEXT,
    ratecode=TEXT,
    trip_type=TEXT,
    pickup_date=DATE,
)

QUARANTINE_SCHEMA = StructType([*FACT_TRIPS_SCHEMA, StructField("broken_rules", TEXT)])

ZONES_SCHEMA = make_schema(location_id=LONG, borough=TEXT, zone=TEXT, service_zone=TEXT)

ZONE_FILE_SCHEMA = make_schema(
    locationid=LONG, borough=TEXT, zone_name=TEXT, service_zone=TEXT
)

QUALITY_LOG_SCHEMA = make_schema(
    checked_at=TIMESTAMP_NTZ,
    check_name=TEXT,
    total_rows=LONG,
    failed_rows=LONG,
    fail_ratio=DOUBLE,
    status=TEXT,
)

RULE_COUNTS_SCHEMA = make_schema(
    pickup_date=DATE, version=TEXT, check_name=TEXT, total_rows=LONG, failed_rows=LONG
)

CYCLE_LOG_SCHEMA = make_schema(loaded_day=DATE, cycle_no=INT, started_at=TIMESTAMP_NTZ)

METRICS_SUMMARY_SCHEMA = make_schema(
    computed_at=DATE,
    window_start=DATE,
    window_end=DATE,
    taxi_type=TEXT,
    trips_count=LONG,
    total_revenue=DOUBLE,
    avg_trip_amount=DOUBLE,
)

REVENUE_DAILY_SCHEMA = make_schema(
    trip_date=DATE,
    taxi_type=TEXT,
    pickup_zone=TEXT,
    trips_count=LONG,
    total_revenue=DOUBLE,
    total_fare=DOUBLE,
    total_tips=DOUBLE,
)

PRICE_SKETCHES_SCHEMA = make_schema(
    pickup_borough=TEXT, pickups=LONG, prices=BinaryType(), pickup_date=DATE
)
