"""Running aggregates over groups of any size.

A window function processes each group in a single task. This module range-partitions oversized groups into evenly
sized slices and runs the window within each slice. Slice boundaries come from a sample and do not affect the result.
The boundaries and the totals carried between slices take only a few rows per shuffle partition. The input rows are
shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.sources.scratch import ScratchTable

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 25


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Build a running sum over following rows, which is 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, F.desc)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over following rows, which is null for the last row."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``keys`` and sorted ascending by ``order``."""
    sliced = _assign_slices(rows, keys, order)
    within_slice_cols = {
        name: agg.over(agg.value, ["_slice", *keys], order)
        for name, agg in aggregates.items()
    }
    merged_cols = {
        name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    carryover = _aggregate_other_slices(
        sliced.filter("_is_cut").withColumn("_group", _group_key(keys)), aggregates
    )
    return (
        sliced.withColumns({**within_slice_cols, "_group": _group_key(keys)})
        .join(F.broadcast(carryover), ["_slice", "_group"], "left")
        .withColumns(merged_cols)
        .select(*rows.columns, *aggregates)
    )


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)


def _group_key(keys: Sequence[str]) -> Column:
    """Return the group's join key. Without ``keys``, use a materialized constant so Spark still plans a hash join."""
    return F.struct(*keys) if keys else F.col("_all")


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's ``_slice`` index within its group, and an ``_is_cut`` flag for groups that were split."""
    # The row ID breaks ties in the sort order. It is materialized so that it stays stable across task retries.
    with_row_ids = rows.withColumns(
        {"_row": F.monotonically_increasing_id(), "_all": F.lit(0)}
    )
    table = ScratchTable(with_row_ids, count=F.count("*"))
    keyed = table.rows.withColumns(
        {"_group": _group_key(keys), "_place": F.struct(*order, "_row")}
    )

    num_slices = _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundaries = _compute_slice_boundaries(
        keyed, table.metrics["count"] // num_slices + 1
    )
    sliced = keyed.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    # Binary search for the number of boundaries at or before the row, unrolled to stay in whole-stage codegen.
    for step in (1 << bit for bit in reversed(range(num_slices.bit_length()))):
        reached_boundary = F.get("_cuts", F.col("_slice") + (step - 1)) <= F.col(
            "_place"
        )
        sliced = sliced.withColumn(
            "_slice", F.col("_slice") + F.when(reached_boundary, step).otherwise(0)
        )
    return sliced.select(
        *rows.columns, "_all", "_slice", F.isnotnull("_cuts").alias("_is_cut")
    )


def _compute_slice_boundaries(df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return the ascending sort keys that start a new slice, for groups larger than about ``rows_per_slice``."""
    stride = rows_per_slice // _SAMPLES_PER_SLICE + 1
    sample = df.filter(F.pmod(F.xxhash64("_row"), F.lit(stride)) == 0)
    ranked = sample.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_group").orderBy("_place"))
    )
    boundaries = ranked.filter(F.col("_rank") % (rows_per_slice // stride) == 0)
    return boundaries.groupBy("_group").agg(
        F.sort_array(F.collect_list("_place")).alias("_cuts")
    )


def _aggregate_other_slices(
    sliced: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice, aggregate its group's preceding or following slices, depending on the aggregate's direction."""
    partial_aggregates = sliced.groupBy("_slice", "_group").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover_cols = (
        agg.over(F.col(name), ["_group"], ["_slice"]).alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    )
    return partial_aggregates.select("_slice", "_group", *carryover_cols)
