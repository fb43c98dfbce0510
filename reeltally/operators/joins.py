"""Join and union helpers that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that adaptive query execution (AQE) can split hot keys.

    AQE splits a skewed partition only if neither of the join's shuffles is shared with another operator. A plain
    join that follows or precedes an aggregation on the same key shares a shuffle with it, leaving the hot key in a
    single task. A null-safe condition is partitioned differently from an aggregation, which gives the join its own
    shuffles. A side that Spark measures as small is broadcast as usual.
    """
    key_aliases = {
        key: f"_other_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`skew_join` against a much smaller ``lookup_df`` with one row per key.

    ``lookup_df`` is the build side of a shuffle hash join, so tasks never buffer the rows of ``df``.
    """
    return skew_join(df, lookup_df.hint("shuffle_hash"), keys, how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``label_col`` column that identifies each row's source."""
    return union_by_name(
        *(df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items())
    )
