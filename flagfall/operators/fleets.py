"""Align each fleet's source schema and union the fleets into one raw trip table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flagfall.functions.expressions import literal, quoted
from flagfall.operators.frames import cast_to_schema, union_by_name
from flagfall.schemas import RAW_TRIPS_SCHEMA

ColumnMappings = Mapping[str, Mapping[str, str]]

_SHARED_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# Per-fleet mapping from source column names to raw table column names, where they differ.
FLEET_RENAMES: ColumnMappings = {
    "yellow": {
        "tpep_pickup_datetime": "pickup_datetime",
        "tpep_dropoff_datetime": "dropoff_datetime",
        **_SHARED_RENAMES,
    },
    "green": {
        "lpep_pickup_datetime": "pickup_datetime",
        "lpep_dropoff_datetime": "dropoff_datetime",
        **_SHARED_RENAMES,
    },
}


def unify_fleets(
    fleet_dfs: Mapping[str, DataFrame], renames: ColumnMappings = FLEET_RENAMES
) -> DataFrame:
    """Union all fleets into the raw schema, with the fleet name as ``taxi_type``.

    Column names are matched case-insensitively. Missing columns are filled with null, and columns
    not in the raw schema are dropped. Streaming DataFrames are supported.
    """
    aligned_dfs = [
        _align_schema(df, fleet, renames.get(fleet, {}))
        for fleet, df in fleet_dfs.items()
    ]
    return union_by_name(aligned_dfs)


def _align_schema(df: DataFrame, fleet: str, renames: Mapping[str, str]) -> DataFrame:
    source_cols = {name.lower(): quoted(name) for name in df.columns}
    renamed_cols = {
        new: source_cols[old.lower()]
        for old, new in renames.items()
        if old.lower() in source_cols
    }
    source_exprs = {**source_cols, **renamed_cols, "taxi_type": literal(fleet)}
    if "pickup_datetime" not in source_exprs:
        raise ValueError(f"No column of fleet {fleet!r} is mapped to pickup_datetime")
    return cast_to_schema(
        df, RAW_TRIPS_SCHEMA, lambda name: source_exprs.get(name, "NULL")
    )
