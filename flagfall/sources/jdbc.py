"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flagfall.operators.frames import cast_to_schema

JDBC_BATCH_SIZE = 50_000


class JdbcTable:
    """A relational table accessed over JDBC.

    ``options`` are passed to Spark's JDBC source. Set ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` to read a large table in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark, self.schema = spark, schema
        defaults = {"preferTimestampNTZ": "true", "fetchsize": str(JDBC_BATCH_SIZE)}
        self._options = {**defaults, **(options or {}), "url": url, "dbtable": name}

    def read(self) -> DataFrame:
        """Read the table. Filters are pushed down to the database."""
        df = self.spark.read.format("jdbc").options(**self._options).load()
        return cast_to_schema(df, self.schema) if self.schema else df

    def read_at_least(self, min_rows: int) -> DataFrame:
        """Return the full table, since a downstream limit already closes the cursors early."""
        return self.read()

    def append(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Insert rows, creating the table if it does not exist."""
        self._writer(df, batch_size).mode("append").save()

    def overwrite(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Drop and recreate the table with the rows in ``df``."""
        self._writer(df, batch_size).mode("overwrite").save()

    def _writer(self, df: DataFrame, batch_size: int | None) -> DataFrameWriter:
        writer = df.write.format("jdbc").option(
            "batchsize", batch_size or JDBC_BATCH_SIZE
        )
        return writer.options(**self._options)
