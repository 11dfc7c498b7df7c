"""Generate a synthetic dataset of edge cases.

Values are drawn from short lists of boundary and invalid values to produce key collisions, ties and
rows on both sides of every threshold. About a third of the source rows are duplicates of one trip.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructField, StructType

from flagfall.functions.money import CHARGES
from flagfall.operators.fleets import FLEET_RENAMES
from flagfall.schemas import DATE, ZONE_FILE_SCHEMA
from tests.builders import fleet_file_schema, trip, write_parquet_file

NAN = math.nan
HUGE_ID = 2**40 + 1

ZONE_ROWS = [
    (0, "Nowhere", "Zero", "Ring"),
    (1, "North", "Mill", "Ring"),
    (2, "North", "Mill", "N/A"),
    (3, "north", " Mill ", None),
    (4, "Île", 'Pier "4", East\\West', ""),
    (5, "N/A", None, "Ring"),
    (6, None, "東市\nsecond line", "Ring"),
    (7, "South", "Never visited", "Ring"),
    (HUGE_ID, "South", "n/a", "Ring"),
]

# Includes both daylight saving transition dates in the test session's time zone.
DAYS = (
    "2023-12-31 2024-01-01 2024-01-06 2024-01-07 2024-01-30 2024-01-31 2024-02-29 2024-03-10"
    " 2024-04-15 2024-04-16 2024-06-30 2024-07-01 2024-07-21 2024-07-23 2024-07-25 2024-07-26"
    " 2024-07-31 2024-11-03 2025-01-15"
).split()
RESTATED_DAYS = ("2023-12-31", "2024-01-06", "2024-04-15", "None")
PICKUP_TIMES = (
    "00:00:00",
    "01:00:00",
    "01:00:01.5",
    "02:30:00",
    "05:59:59.9",
    "12:00:00",
    "23:59:59.999",
)
DURATIONS_SECONDS = (
    -30,
    0,
    0.5,
    59,
    59.2,
    60,
    61,
    600,
    601,
    1200,
    3600,
    10_800,
    10_801,
    200_000,
)
LOCATION_IDS = (None, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99, -1, HUGE_ID)

COLUMN_VALUES = {
    "taxi_type": ("yellow",) * 6 + ("green",) * 4 + ("Yellow", "", None),
    "trip_distance": (
        None,
        NAN,
        -1.0,
        -0.0,
        0.05,
        0.1,
        1.0,
        2.5,
        7.25,
        99.99,
        100.0,
        100.01,
        2e5,
    ),
    **{charge: (None, NAN, 0.0, 0.0, 0.5, -0.5, 2.75) for charge in CHARGES},
    "fare_amount": (
        None,
        NAN,
        -5.0,
        0.0,
        0.01,
        2.49,
        2.5,
        10.0,
        10.0,
        10.0,
        10.5,
        13.75,
        900.0,
    ),
    "total_amount": (
        None,
        NAN,
        -12.35,
        -500.0,
        0.0,
        0.01,
        12.35,
        12.35,
        30.1,
        500.0,
        500.01,
        1e7,
    ),
    "vendor_id": (None, 1, 2, 2, 6),
    "pickup_location_id": LOCATION_IDS,
    "dropoff_location_id": LOCATION_IDS,
    "passenger_count": (None, 0, 1, 300, 70_000),
    "payment_type": (None, 0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 9),
    "ratecode_id": (None, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 99),
    "trip_type": (None, NAN, 1.0, 2.0),
}


def write_edge_case_dataset(data_dir: Path, trips: int = 3000, seed: int = 7) -> str:
    """Write all input tables, scaled to approximately ``trips`` distinct source trips."""
    rng = random.Random(seed)
    source_rows = [_generate_edge_case_trip(rng) for _ in range(trips)]
    sample = rng.sample(source_rows, trips // 10)
    refunds = [
        {**row, "total_amount": -(row["total_amount"] or 0)}
        for row in sample + sample[::3]
    ]
    source_rows += sample[::2] + refunds + [trip("2024-01-06 12:00")] * (trips // 2)
    rng.shuffle(source_rows)

    def is_on_restated_day(row: dict) -> bool:
        return str(row["pickup_datetime"])[:10] in RESTATED_DAYS

    new_rows = [_generate_edge_case_trip(rng) for _ in range(trips // 5)]
    restated_rows = [
        row
        for row in source_rows + new_rows
        if is_on_restated_day(row) and rng.random() < 0.7
    ]
    new_date_rows = [trip("2024-05-05 10:00")] if trips else []
    write_parquet_file(data_dir / "trips_raw.parquet", source_rows)
    write_parquet_file(
        data_dir / "trips_restated.parquet", restated_rows + new_date_rows
    )
    write_parquet_file(
        data_dir / "trips_late.parquet", new_rows[:12] + sample[:3] + new_date_rows
    )
    zones = [dict(zip(ZONE_FILE_SCHEMA.names, row)) for row in ZONE_ROWS]
    write_parquet_file(data_dir / "zone_lookup.parquet", zones, ZONE_FILE_SCHEMA)

    months = (date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1))
    for fleet, column_mapping in FLEET_RENAMES.items():
        rows = [_generate_edge_case_trip(rng) for _ in range(trips // 10)]
        for row in rows:
            row.update(
                {
                    fleet_column: row[raw_column]
                    for fleet_column, raw_column in column_mapping.items()
                }
            )
            row["file_month"] = rng.choice(months)
        missing_column = "trip_type" if fleet == "yellow" else "airport_fee"
        fields = [
            field
            for field in fleet_file_schema(column_mapping)
            if field.name != missing_column
        ]
        schema = StructType([*fields, StructField("file_month", DATE)])
        write_parquet_file(data_dir / f"{fleet}_tripdata.parquet", rows, schema)
    return str(data_dir)


def _generate_edge_case_trip(rng: random.Random) -> dict:
    pickup = datetime.fromisoformat(f"{rng.choice(DAYS)} {rng.choice(PICKUP_TIMES)}")
    dropoff = pickup + timedelta(seconds=rng.choice(DURATIONS_SECONDS))
    if rng.random() < 0.06:
        dropoff = rng.choice(
            (None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 0, 0, 500))
        )
    return {
        "pickup_datetime": None if rng.random() < 0.02 else pickup,
        "dropoff_datetime": dropoff,
        **{column: rng.choice(values) for column, values in COLUMN_VALUES.items()},
    }
