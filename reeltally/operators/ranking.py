"""Top-N selection and row numbering, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.running import sum_before, with_running_aggregates

DEFAULT_TOP_N = 5

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so no task receives all rows of
    a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def add_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a 1-based row number as ``place``, in ascending ``order``, without a single-partition sort."""
    return with_running_aggregates(
        df, [], order, place=sum_before(F.lit(1))
    ).withColumn("place", F.col("place") + 1)
