"""Tests for cleaning trips and zones and for unioning fleet data."""

import math
from datetime import date, datetime

import pytest

from flagfall.operators import cleaning
from flagfall.operators.fleets import unify_fleets
from flagfall.schemas import FACT_TRIPS_SCHEMA, RAW_TRIPS_SCHEMA
from flagfall.sources.dataset import read_raw
from tests.builders import make_fact_df, make_raw_df, route, collect_rows, trip
from tests.comparison import assert_same_rows


def test_fact_table_matches_declared_schema(spark):
    assert (
        make_fact_df(spark, [trip()]).schema.simpleString()
        == FACT_TRIPS_SCHEMA.simpleString()
    )


def test_unmapped_and_null_codes_decode_to_unknown(spark):
    trips = [
        trip(vendor_id=code, payment_type=code, ratecode_id=code)
        for code in (2, 5, 0, None)
    ]
    assert collect_rows(
        make_fact_df(spark, trips), "vendor_id", "payment_type", "ratecode"
    ) == [
        ("VeriFone Inc.", "Cash", "JFK"),
        ("Unknown", "Unknown", "Negotiated fare"),
        ("Unknown", "Unknown", "Unknown"),
        ("Unknown", "Unknown", "Unknown"),
    ]


def test_code_mappings_can_be_overridden(spark):
    raw_df = make_raw_df(spark, [trip(vendor_id=7), trip(vendor_id=1)])
    decoded_df = cleaning.decode_vendor(raw_df, {7: "O'Neill \\ Sons"})
    assert collect_rows(decoded_df, "vendor_id") == [("O'Neill \\ Sons",), ("Unknown",)]


def test_missing_numeric_values_default_to_zero_except_airport_fee(spark):
    trips = [
        trip(
            **route(None, None),
            passenger_count=None,
            fare_amount=missing,
            airport_fee=missing
        )
        for missing in (None, math.nan)
    ]
    null_row, nan_row = make_fact_df(spark, trips).collect()
    for row in (null_row, nan_row):
        assert (
            row.pickup_location_id
            == row.dropoff_location_id
            == row.passenger_count
            == 0
        )
        assert row.fare_amount == 0
    assert null_row.airport_fee is None
    assert math.isnan(nan_row.airport_fee)


def test_normalizes_numeric_and_string_trip_types(spark):
    numeric_df = make_fact_df(
        spark, [trip(trip_type=value) for value in (1.0, math.nan, None)]
    )
    assert collect_rows(numeric_df, "trip_type") == [("1.0",), (None,), (None,)]
    string_df = spark.sql("VALUES ('2'), (''), ('nan'), ('None') AS t(trip_type)")
    assert collect_rows(cleaning.normalize_trip_type(string_df)) == [
        ("2.0",),
        (None,),
        (None,),
        (None,),
    ]


def test_chained_transforms_match_build_fact(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir).selectExpr("*", "'Y' AS store_and_fwd_flag")
    transformed_df = (
        raw_df.transform(cleaning.project_fact_columns)
        .transform(cleaning.decode_vendor)
        .transform(cleaning.decode_payment)
        .transform(cleaning.decode_ratecode)
        .transform(cleaning.default_integers)
        .transform(cleaning.default_measures)
        .transform(cleaning.normalize_trip_type)
    )
    assert_same_rows(transformed_df, cleaning.build_fact(raw_df).drop("pickup_date"))


def test_clean_trips_filters_by_min_date_and_keeps_duplicates(spark):
    pickups = (None, "2023-12-31 23:59:59.999999", "2024-01-01", "2024-01-01")
    raw_df = make_raw_df(spark, map(trip, pickups))
    assert (
        collect_rows(cleaning.clean_trips(raw_df), "pickup_date")
        == [(date(2024, 1, 1),)] * 2
    )
    assert cleaning.clean_trips(raw_df, floor=date(2023, 1, 1)).count() == 3


def test_clean_zones_renames_columns_by_position_and_preserves_spelling(spark):
    zones_df = spark.sql(
        "VALUES (1, 'N/A', ' n/a ', string(NULL)) AS t(`Location ID`, b, z, s)"
    )
    assert cleaning.clean_zones(zones_df).first().asDict() == {
        "location_id": 1,
        "borough": "",
        "zone": " n/a ",
        "service_zone": "",
    }


def test_new_fleet_requires_only_column_mapping(spark):
    fleet_df = spark.sql(
        "VALUES (TIMESTAMP_NTZ'2024-03-10 02:30', 2, 1) AS t(Began, Airport_fee, x)"
    )
    combined_df = unify_fleets(
        {"blue": fleet_df}, {"blue": {"began": "pickup_datetime"}}
    )
    assert combined_df.schema.simpleString() == RAW_TRIPS_SCHEMA.simpleString()
    assert {k: v for k, v in combined_df.first().asDict().items() if v is not None} == {
        "taxi_type": "blue",
        "pickup_datetime": datetime(2024, 3, 10, 2, 30),
        "airport_fee": 2.0,
    }
    with pytest.raises(ValueError, match="pickup_datetime"):
        unify_fleets({"blue": fleet_df})
