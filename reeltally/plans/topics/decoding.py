"""Jobs that decode topics into typed tables and audit, quarantine and replay rejected records."""

from __future__ import annotations

import logging
import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently
from reeltally.feeds import ALL_COLUMNS, FEEDS, MOVIES, RATINGS, TAGS, Feed
from reeltally.operators.joins import union_with_label
from reeltally.operators.message_fields import repair_json_fields
from reeltally.operators.messages import (
    POSITION_COLUMNS,
    convert_fields,
    decode,
    encode,
    validate_records,
    is_valid,
)
from reeltally.sources.bookmark import OffsetCheckpoint
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import Source, open_inputs
from reeltally.sources.scratch import resolve_output_path
from reeltally.sources.tables import AppendTable
from reeltally.sources.topics import open_topics
from reeltally.transfer import deliver, store_decoded

log = logging.getLogger(__name__)


def decode_movies(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Decode the movies topic into a typed table, dropping records without a valid movie id."""
    return _decode_to_table(spark, source, MOVIES, output_dir)


def decode_ratings(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Decode the ratings topic into a typed table, dropping records without a valid movie id or rating."""
    return _decode_to_table(spark, source, RATINGS, output_dir)


def decode_tags(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Decode the tags topic into a typed table, dropping records with no valid movie id or no tag."""
    return _decode_to_table(spark, source, TAGS, output_dir)


def decode_audit(
    spark: SparkSession, source: Source, *, preview_rows: int = 5
) -> DataFrame:
    """Count each topic's raw, decoded and dropped records to detect silent data loss.

    The counts come from a single scan. The schema and a preview of the raw and decoded rows are logged.
    """
    inputs = open_inputs(spark, source)

    def audit_feed(feed: Feed) -> DataFrame:
        records = inputs.topic(feed).read()
        log.info(
            "Raw %s: %s",
            feed.name,
            records.select("msg_value", "msg_time").take(preview_rows),
        )
        log.info(
            "Decoded %s (%s): %s",
            feed.name,
            feed.schema,
            decode(records, feed).take(preview_rows),
        )
        return validate_records(records, feed).agg(
            F.count("*").alias("raw_count"), F.count("reason").alias("dropped_count")
        )

    counts = union_with_label(
        "topic",
        {
            feed.name: df
            for feed, df in map_concurrently(spark, FEEDS, audit_feed).items()
        },
    )
    decoded_count = (F.col("raw_count") - F.col("dropped_count")).alias("decoded_count")
    return counts.select("topic", "raw_count", decoded_count, "dropped_count")


def quarantine_messages(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write undecodable records to a quarantine table, preserving their raw bytes for later repair.

    ``reason`` is the first that applies of 'no_value', 'not_an_object', 'bad_movie_id', 'bad_rating' and 'no_tag'.
    """
    topics = open_inputs(spark, source).topics
    rejected = {
        feed.name: _get_rejected_records(topic.read(), feed)
        for feed, topic in topics.items()
    }
    quarantine = write_table(
        union_with_label("topic", rejected),
        resolve_output_path(spark, output_dir, "quarantine"),
    )
    return quarantine.drop("msg_key", "msg_value")


def replay_quarantined_messages(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    retry_location: str | None = None,
) -> DataFrame:
    """Repair, republish and return the undecodable records whose content can be recovered.

    They are sent to ``movies_retry``, ``ratings_retry`` and ``tags_retry`` at ``retry_location``, a directory or
    ``kafka://`` address. The quarantine tables keep all rejected records with their raw bytes and an ``is_repaired``
    flag. Later runs process only new records.
    """
    inputs = open_inputs(spark, source)
    output_path = resolve_output_path(spark, output_dir, "replay")
    topic_names = {feed.name: f"{feed.name}_retry" for feed in FEEDS}
    retry_topics = open_topics(
        spark, retry_location or f"{output_path}/topics", topic_names
    )

    def replay_feed(feed: Feed) -> DataFrame:
        checkpoint = OffsetCheckpoint(spark, f"{output_path}/offsets/{feed.name}")
        rejected = _get_rejected_records(
            checkpoint.unread(feed, inputs.topic(feed)), feed
        ).withColumnRenamed("reason", "fault")
        repair_results = (
            convert_fields(repair_json_fields(rejected, feed), feed)
            .withColumn("is_repaired", is_valid())
            .drop("reason")
        )
        table = AppendTable(
            spark,
            f"{output_path}/quarantine/{feed.name}",
            repair_results.schema.toDDL(),
        )
        run_id = checkpoint.next_run()
        # An interrupted run may already have published its rows, so the retry reuses the rows it committed.
        if run_id not in table.versions():
            table.commit(repair_results, run_id)
        committed = table.read_versions([run_id])
        deliver(
            encode(committed.filter("is_repaired")),
            retry_topics[feed],
            f"{zlib.crc32(output_path.encode())}-{run_id}",
        )
        checkpoint.advance({feed: committed})
        return (
            table.read().filter("is_repaired").select(*POSITION_COLUMNS, *feed.columns)
        )

    repaired = {
        feed.name: df
        for feed, df in map_concurrently(spark, FEEDS, replay_feed).items()
    }
    return union_with_label("topic", repaired).select(
        "topic", *POSITION_COLUMNS, *ALL_COLUMNS
    )


def _get_rejected_records(records: DataFrame, feed: Feed) -> DataFrame:
    return (
        validate_records(records, feed)
        .filter(~is_valid())
        .select(*POSITION_COLUMNS, "reason", "msg_key", "msg_value")
    )


def _decode_to_table(
    spark: SparkSession, source: Source, feed: Feed, output_dir: str | None
) -> DataFrame:
    write_output = partial(
        write_table, path=resolve_output_path(spark, output_dir, f"decoded_{feed.name}")
    )
    decoded, _ = store_decoded(
        open_inputs(spark, source).topic(feed).read(), feed, write_output
    )
    return decoded
