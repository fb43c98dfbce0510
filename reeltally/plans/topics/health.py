"""Topic health checks for offset gaps, partition skew and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import RATINGS
from reeltally.operators.joins import union_with_label
from reeltally.operators.message_fields import profile_json_fields
from reeltally.operators.messages import POSITION_COLUMNS
from reeltally.operators.topic_health import (
    compute_offset_ranges,
    simulate_partition_load,
)
from reeltally.sources.inputs import Source, open_inputs


def topic_offset_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Report each partition's offset range and gaps to detect lost records.

    ``missing_count`` offsets are missing across ``gap_count`` gaps, the longest spanning ``largest_gap`` offsets.
    """
    topics = open_inputs(spark, source).topics
    offsets = {
        feed.name: topic.read().select(*POSITION_COLUMNS)
        for feed, topic in topics.items()
    }
    return compute_offset_ranges(union_with_label("topic", offsets))


def key_partition_load(
    spark: SparkSession, source: Source, *, partition_counts: Sequence[int] = (8, 32)
) -> DataFrame:
    """Simulate the distribution of keyed ratings for different partition counts before resizing the topic.

    A movie key maps to a single partition, so resizing cannot shrink a partition below its ``top_key_records``.
    """
    return simulate_partition_load(
        open_inputs(spark, source).topic(RATINGS).read(), partition_counts
    )


def discover_message_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Detect schema drift by profiling each topic's JSON fields, their types and when they were first seen.

    Every complete JSON object is counted, even if it cannot be decoded. An absent declared field is reported with
    the type 'missing', and a duplicate key uses its last value.
    """
    topics = open_inputs(spark, source).topics
    return union_with_label(
        "topic",
        {
            feed.name: profile_json_fields(topic.read(), feed)
            for feed, topic in topics.items()
        },
    )
