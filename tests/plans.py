"""Helpers for inspecting physical plans and Spark's SQL execution history."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the row count of the largest shuffle in its own plan."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_formatted_plan(df)
    )
    return max(int(float(row_count)) for row_count in row_counts)


@contextmanager
def scans_of(spark: SparkSession, table: str) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the scans of ``table`` executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution_list = status_store.executionsList()
        return (execution_list.apply(i) for i in reversed(range(execution_list.size())))

    spark.range(1).collect()
    scans = []
    baseline_id = next(iter_executions_newest_first()).executionId()
    yield scans
    for execution in iter_executions_newest_first():
        if execution.executionId() == baseline_id:
            return
        tree, *nodes = re.split(r"\n\n+", execution.physicalPlanDescription())
        final_tree = tree.partition("== Initial Plan ==")[0]
        scan_ids = tuple(re.findall(r"Scan parquet +(\(\d+\))", final_tree))
        scans += [
            node for node in nodes if node.startswith(scan_ids) and f"/{table}" in node
        ]
