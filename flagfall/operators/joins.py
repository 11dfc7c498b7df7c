"""Zone lookups, null-safe joins and salted joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.expressions import all_of, with_columns
from flagfall.operators.sizing import Snapshot, broadcast_if_small

ROUTE = ("pickup_location_id", "dropoff_location_id")

# Trips have no rider ID, so this travel pattern is used as a proxy.
SIGNATURE_KEYS = (*ROUTE, "payment_type", "pickup_hour")

# Use several salts per shuffle partition so a hot key's rows are spread evenly across tasks.
SALTS_PER_PARTITION = 4

# Arguments: left DataFrame, right DataFrame, join keys, join type.
JoinFn = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def lookup_zone(
    df: DataFrame,
    zones: DataFrame,
    attrs: Sequence[str],
    key: str = "pickup_location_id",
) -> DataFrame:
    """Add zone attribute columns such as ``pickup_borough``, using ``''`` for unknown location IDs.

    Location IDs are unique in the dimension, so no rows are dropped or duplicated.
    """
    attr_by_alias = {key.removesuffix("location_id") + attr: attr for attr in attrs}
    lookup_df = zones.selectExpr(
        "location_id AS _zone_id", *(f"{a} AS {n}" for n, a in attr_by_alias.items())
    )
    joined = df.join(broadcast_if_small(lookup_df), F.expr(f"{key} = _zone_id"), "left")
    return with_columns(
        joined.drop("_zone_id"),
        **{name: f"coalesce({name}, '')" for name in attr_by_alias},
    )


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows whose pickup and dropoff locations are both in the zone dimension."""
    zone_ids = broadcast_if_small(zones.selectExpr("location_id AS _zone_id"))
    for key in ROUTE:
        df = df.join(zone_ids, F.expr(f"{key} = _zone_id"), "left_semi")
    return df


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join; null keys match, as in ``GROUP BY``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(*(f"{key} <=> {alias}" for key, alias in aliases.items()))
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a standard equi-join; null keys never match."""
    return left.join(right, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    join: JoinFn = equi_join,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    ``df`` is salted with a hash of its ``salt_by`` column, and each lookup row is replicated only
    for the salts that occur with its key. Finding those salts takes a second scan of ``df``'s keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = with_columns(
        df, _salt=f"pmod(xxhash64({salt_by}), {SALTS_PER_PARTITION * num_partitions})"
    )
    salted_lookup = join(
        salted.select(*keys, "_salt").distinct(), lookup_df, list(keys), "inner"
    )
    return join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_snapshot(
    df: DataFrame,
    snapshot: Snapshot,
    keys: Sequence[str],
    salt_by: str = "pickup_datetime",
    how: str = "inner",
    join: JoinFn = equi_join,
) -> DataFrame:
    """Use a broadcast join if the snapshot's measured size is small, otherwise a salted join."""
    if snapshot.is_small:
        return join(df, snapshot.join_side, list(keys), how)
    return salted_join(df, snapshot.rows, keys, salt_by, how, join)


def semi_join_signatures(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = SIGNATURE_KEYS
) -> DataFrame:
    """Return the rows of ``left`` whose signature also occurs in ``right``."""
    return join_on_keys(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join_signatures(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = SIGNATURE_KEYS
) -> DataFrame:
    """Return the rows of ``left`` whose signature does not occur in ``right``."""
    return join_on_keys(left, right.select(*keys).distinct(), keys, "left_anti")
