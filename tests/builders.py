"""Builders for trip and zone test data. All values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from flagfall.operators.cleaning import build_fact
from flagfall.operators.fleets import FLEET_RENAMES
from flagfall.schemas import RAW_TRIPS_SCHEMA, ZONES_SCHEMA, make_schema


def trip(
    pickup: str | None = "2024-01-10 08:00", seconds: float | None = 600, **values
) -> dict:
    """Build a raw trip record with valid defaults, overridden by ``values``."""
    start = datetime.fromisoformat(pickup) if pickup else None
    end = start + timedelta(seconds=seconds) if start and seconds is not None else None
    unknown_columns = values.keys() - set(RAW_TRIPS_SCHEMA.names)
    assert not unknown_columns, unknown_columns
    return {
        "taxi_type": "yellow",
        "pickup_datetime": start,
        "dropoff_datetime": end,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "total_amount": 10.0,
        "vendor_id": 1,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "passenger_count": 1,
        "payment_type": 1,
        "ratecode_id": 1,
        **values,
    }


def route(pickup_id: int | None, dropoff_id: int | None) -> dict:
    """Return pickup and dropoff location overrides for :func:`trip`."""
    return {"pickup_location_id": pickup_id, "dropoff_location_id": dropoff_id}


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = RAW_TRIPS_SCHEMA
) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_parquet_file(
    path: Path, rows: Iterable[dict], schema: StructType = RAW_TRIPS_SCHEMA
) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_fleet_file(
    directory: Path,
    fleet: str,
    month: str,
    trips: Iterable[dict],
    **type_overrides: DataType,
) -> str:
    """Write a monthly trip file with the fleet's source column names and any type overrides."""
    renames = FLEET_RENAMES[fleet]
    rows = [
        {**row, **{source: row[raw] for source, raw in renames.items()}}
        for row in trips
    ]
    path = directory / f"{fleet}_tripdata_{month}.parquet"
    return write_parquet_file(path, rows, fleet_file_schema(renames, **type_overrides))


def fleet_file_schema(
    renames: Mapping[str, str], **type_overrides: DataType
) -> StructType:
    """Derive a fleet's source file schema from the raw trip schema."""
    source_names = {raw: source for source, raw in renames.items()}
    columns = {
        source_names.get(f.name, f.name): f.dataType
        for f in RAW_TRIPS_SCHEMA
        if f.name != "taxi_type"
    }
    return make_schema(**{**columns, **type_overrides})


def write_zone_file(path: Path) -> str:
    """Write a zone lookup CSV containing only the default pickup zone of :func:`trip`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text('"Id","District","Name","Area"\n1,"North","Mill","Ring"\n')
    return str(path)


def make_raw_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the raw trip schema."""
    return spark.createDataFrame(make_arrow_table(trips), RAW_TRIPS_SCHEMA)


def make_fact_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    """Build the cleaned fact table from raw trip records."""
    return build_fact(make_raw_df(spark, trips))


def make_zones_df(spark: SparkSession, zones: dict[int, tuple[str, str]]) -> DataFrame:
    """Build the zone dimension from a mapping of location ID to (borough, zone name)."""
    rows = [
        dict(zip(ZONES_SCHEMA.names, (zone_id, *names, "Ring")))
        for zone_id, names in zones.items()
    ]
    return spark.createDataFrame(make_arrow_table(rows, ZONES_SCHEMA), ZONES_SCHEMA)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = collect_rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def count_trips_per_day(fact_df: DataFrame) -> dict[str, int]:
    """Return cleaned trip counts keyed by pickup date string."""
    return {
        str(day): trip_count
        for day, trip_count in fact_df.groupBy("pickup_date").count().collect()
    }
