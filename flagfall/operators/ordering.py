"""Sorting, ranking and limiting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 100_000

# Metrics are rounded to this many decimals for ranking, so floating-point noise never breaks a tie.
TIE_DECIMALS = 6


def sort_report(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by the given columns with nulls last; a leading ``-`` means descending."""
    return df.orderBy(
        *(
            F.desc_nulls_last(key[1:]) if key[0] == "-" else F.asc_nulls_last(key)
            for key in order_by
        )
    )


def top_k(df: DataFrame, metric: str, k: int, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by descending ``metric``. Each task keeps only its local top ``k``."""
    return df.orderBy(*_build_rank_order(metric, tiebreakers)).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    metric: str,
    k: int,
    tiebreakers: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``metric``, with a 1-based rank in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*_build_rank_order(metric, tiebreakers))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {k}"
    )


def take_sample(df: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """Return up to ``n`` arbitrary rows. This is a cheap limit, not a random sample."""
    return df.limit(n)


def _build_rank_order(metric: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [F.round(metric, TIE_DECIMALS).desc(), *map(F.asc_nulls_last, tiebreakers)]
