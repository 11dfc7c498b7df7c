"""DataFrame utilities that are robust to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import salted_join
from flagfall.operators.sizing import estimate_size_bytes
from flagfall.session import new_scratch_path
from flagfall.sources.locations import Location, work_folder


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Compute the rows now, into a table below ``spark.checkpoint.dir`` that outlives executors.

    With ``rows_per_file``, a task begins a further file after that many rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(table: Location, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read a Parquet table, first computing and atomically writing it if it does not exist."""
    if not table.exists():
        with work_folder(table.parent / "_work") as staging_dir:
            compute().write.parquet((staging_dir / table.name).path, compression="zstd")
            (staging_dir / table.name).move_to(table)
    return table.spark.read.parquet(table.path)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique join keys.

    The lookup table is broadcast if its files fit Spark's broadcast threshold. Otherwise ``df`` is
    salted by its ``salt_by`` column and scanned twice, so call ``materialize`` on both sides first.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    if estimate_size_bytes(lookup_df) <= sql_conf.autoBroadcastJoinThreshold():
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how)


def document_key(*extra_cols: Column) -> Column:
    """Build a document key that handles null or duplicate ``doc_id``. Identical rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_cols)


def join_document_results(
    docs: DataFrame, join_key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results``, which must have at most one row per ``document`` key, to ``docs``.

    Results are added as one struct column, whose non-conflicting name is also returned. They grow
    with the corpus, so they are never broadcast and the same plan is used at every scale.
    """
    result_col = unique_column_name(docs, "findings")
    struct_df = results.select(F.struct("*").alias(result_col)).hint("merge")
    return (
        docs.join(struct_df, join_key == F.col(result_col)["document"], "left"),
        result_col,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that is not already used in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once wherever the optimizer moves the result."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
