"""Publish rows to topics and store consumed records, reporting record counts.

Counts are collected during the write itself, so they need no extra pass and always match the written data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently
from reeltally.feeds import KEY_FIELD, TOPIC_PARTITIONS, Feed
from reeltally.operators.messages import decode, encode, parse_csv_lines
from reeltally.sources.csv_files import read_feed_files
from reeltally.sources.inputs import Inputs
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.topics import Topic, Topics

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Messages could not be delivered, even after Spark retried the tasks."""


@dataclass(frozen=True)
class DecodeCounts:
    raw: int
    decoded: int

    def __add__(self, other: DecodeCounts) -> DecodeCounts:
        return DecodeCounts(self.raw + other.raw, self.decoded + other.decoded)


def deliver(messages: DataFrame, topic: Topic, send_id: str | None = None) -> int:
    """Send messages to a topic and return the number sent. Log and raise :class:`DeliveryError` on failure."""
    try:
        sent_count = topic.send(messages, send_id)
    except Exception as error:
        log.error("Delivery to topic %s failed", topic.name)
        raise DeliveryError(f"Delivery to topic {topic.name} failed") from error
    log.info("Sent %d messages to topic %s; no delivery failed", sent_count, topic.name)
    return sent_count


def publish(
    spark: SparkSession,
    feed_dfs: Mapping[Feed, DataFrame],
    topics: Topics,
    partitions: int = TOPIC_PARTITIONS,
    key_field: str | None = KEY_FIELD,
) -> dict[Feed, int]:
    """Append each feed's rows (with a ``fields`` column) to its topic and return the message count per feed.

    A failure on one topic does not prevent publishing to the others.
    """
    return map_concurrently(
        spark,
        feed_dfs,
        lambda feed: deliver(
            encode(feed_dfs[feed], partitions, key_field), topics[feed]
        ),
    )


@scratch_scope()
def publish_files(
    spark: SparkSession,
    folder: str,
    topics: Topics,
    partitions: int = TOPIC_PARTITIONS,
    key_field: str | None = KEY_FIELD,
) -> dict[Feed, int]:
    """Read ``movies.csv``, ``ratings.csv`` and ``tags.csv`` from ``folder`` and :func:`publish` them.

    Each input can be a file or a directory. Nothing is sent if any input contains an unterminated quote.
    """
    feed_dfs = map_concurrently(
        spark, topics, lambda feed: read_feed_files(spark, folder, feed)
    )
    return publish(spark, feed_dfs, topics, partitions, key_field)


def publish_lines(
    inputs: Inputs,
    topics: Topics,
    partitions: int = TOPIC_PARTITIONS,
    key_field: str | None = KEY_FIELD,
) -> dict[Feed, int]:
    """Parse the input table of CSV lines for each topic and :func:`publish` the rows."""
    feed_dfs = {feed: parse_csv_lines(inputs.lines(feed), feed) for feed in topics}
    return publish(inputs.spark, feed_dfs, topics, partitions, key_field)


def store_decoded(
    records: DataFrame,
    feed: Feed,
    write_fn: Callable[[DataFrame], DataFrame],
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DecodeCounts]:
    """Decode records, write them with ``write_fn``, and log the counts. Return the stored rows and the counts.

    The stored rows are a stable snapshot, whereas each action on ``records`` may read newly appended messages.
    """
    raw_observation = Observation()
    decoded_observation = Observation()
    count_expr = F.count("*").alias("count")
    stored_df = write_fn(
        decode(records.observe(raw_observation, count_expr), feed, keep).observe(
            decoded_observation, count_expr
        )
    )
    counts = DecodeCounts(
        raw_observation.get["count"], decoded_observation.get["count"]
    )
    log.info(
        "Read %s (%s): %d raw records, %d decoded",
        feed.name,
        feed.schema,
        counts.raw,
        counts.decoded,
    )
    return stored_df, counts
