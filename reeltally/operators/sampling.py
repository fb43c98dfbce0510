"""Deterministic seeded sampling, independent of row order, partitioning and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ranking import top_n_per_group


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, uniformly without replacement. Duplicates count as separate rows.

    Each row gets a hash-derived exponential arrival time, and the earliest rows are selected. Duplicates would hash
    to the same value, so they are counted and only their earliest arrival times are generated: with n copies
    remaining, the interarrival time is an exponential variate divided by n.
    """
    num_copies = F.col("_copies")

    def add_interarrival_time(acc: Column, copy_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns, copy_index), 11)
            + 1
        ) / 2.0**53
        return acc - F.log(uniform) / (num_copies - copy_index + 1)

    candidates = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least(num_copies, F.lit(sample_size)))),
        )
        .withColumn(
            "_time",
            F.aggregate(
                F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_interarrival_time
            ),
        )
    )
    return top_n_per_group(
        candidates, keys, ["_time", *df.columns], sample_size
    ).select(*df.columns)
