"""Topic health checks that do not require decoding records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.messages import partition_for_key

_PARTITION_COLUMNS = ("topic", "msg_partition")


def compute_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the first offset, last offset and gap statistics for each topic partition.

    Topics have few partitions, so sorting an entire partition is avoided. Offsets are packed into 64-bit bitmaps
    before the shuffle, then adjacent ranges are merged in three passes, with at most 2**20 ranges per bucket.
    """
    ranges = _compute_bitmap_ranges(records)
    first_offset = F.col("first_offset")
    for bucket in (
        F.shiftright(first_offset, 26),
        F.shiftright(first_offset, 46),
        F.lit(0),
    ):
        ranges = _merge_ranges(ranges, bucket)
    missing_count = F.col("last_offset") - first_offset - F.col("record_count") + 1
    return ranges.select(
        *_PARTITION_COLUMNS,
        "first_offset",
        "last_offset",
        "record_count",
        missing_count.alias("missing_count"),
        "gap_count",
        "largest_gap",
    )


def _compute_bitmap_ranges(records: DataFrame) -> DataFrame:
    bitmaps = records.groupBy(
        *_PARTITION_COLUMNS, F.shiftright("msg_offset", 6).alias("word")
    ).agg(
        F.bin(F.bit_or(F.expr("shiftleft(1L, int(msg_offset & 63))"))).alias("bits"),
        F.count("*").alias("record_count"),
    )
    trimmed_bits = F.rtrim("bits", F.lit("0"))
    gaps = F.regexp_extract_all(trimmed_bits, F.lit("(0+)"))
    last_offset = F.col("word") * 64 + (F.length("bits") - 1)
    return bitmaps.select(
        *_PARTITION_COLUMNS,
        (last_offset - (F.length(trimmed_bits) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        "record_count",
        F.size(gaps).alias("gap_count"),
        F.zeroifnull(F.length(F.array_max(gaps))).alias("largest_gap"),
    )


def _merge_ranges(ranges: DataFrame, bucket: Column) -> DataFrame:
    bucket_window = Window.partitionBy(*_PARTITION_COLUMNS, "span").orderBy(
        "first_offset"
    )
    gap_before = F.col("first_offset") - F.lag("last_offset").over(bucket_window) - 1
    return (
        ranges.withColumn("span", bucket)
        .withColumn("gap_before", gap_before)
        .groupBy(*_PARTITION_COLUMNS, "span")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("record_count").alias("record_count"),
            (F.sum("gap_count") + F.count_if(F.col("gap_before") > 0)).alias(
                "gap_count"
            ),
            F.max(F.greatest("largest_gap", "gap_before")).alias("largest_gap"),
        )
    )


def simulate_partition_load(
    records: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Simulate the distribution of keyed records across partitions for each of ``partition_counts``."""
    key_counts = records.filter(F.col("msg_key").isNotNull()).groupBy("msg_key").count()
    target_partition = partition_for_key(
        F.col("msg_key"), F.col("partition_count")
    ).alias("target_partition")
    return (
        key_counts.withColumn(
            "partition_count", F.explode(F.lit(list(partition_counts)))
        )
        .groupBy("partition_count", target_partition)
        .agg(
            F.sum("count").alias("record_count"),
            F.count("*").alias("key_count"),
            F.max("count").alias("top_key_records"),
        )
    )
