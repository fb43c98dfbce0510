"""Jobs that publish messages to topics.

Jobs append to the given ``topics``, defaulting to empty file-backed topics created for the run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently
from reeltally.feeds import KEY_FIELD, MOVIES, RATINGS, TAGS, TOPIC_PARTITIONS, Feed
from reeltally.operators.joins import union_by_name, union_with_label
from reeltally.operators.messages import format_as_text, add_string_fields
from reeltally.sources.inputs import Source, open_inputs
from reeltally.sources.scratch import materialize, resolve_output_path
from reeltally.sources.topics import Topics, create_scratch_topics, open_topics
from reeltally.transfer import publish, publish_files, publish_lines, store_decoded

RATING_KEYS = {"ratings_by_user": "userId", "ratings_unkeyed": None}


def publish_movies(
    spark: SparkSession, source: Source, *, topics: Topics | None = None
) -> DataFrame:
    """Publish each movie line as JSON, keyed by movie, and return the topic's messages as text."""
    return _publish_and_read_back(spark, source, MOVIES, topics)


def publish_ratings(
    spark: SparkSession, source: Source, *, topics: Topics | None = None
) -> DataFrame:
    """Publish each rating line as JSON, keyed by movie, and return the topic's messages as text."""
    return _publish_and_read_back(spark, source, RATINGS, topics)


def publish_tags(
    spark: SparkSession, source: Source, *, topics: Topics | None = None
) -> DataFrame:
    """Publish each tag line as JSON, keyed by movie, and return the topic's messages as text."""
    return _publish_and_read_back(spark, source, TAGS, topics)


def publish_all_topics(
    spark: SparkSession,
    source: Source,
    *,
    topics: Topics | None = None,
    partitions: int = TOPIC_PARTITIONS,
    csv_folder: str | None = None,
    key_field: str | None = KEY_FIELD,
) -> DataFrame:
    """Publish the movie, rating and tag files, and count the messages and distinct keys per topic partition.

    Input is read from ``csv_folder`` if given, otherwise from the source's raw line tables. Create ``topics`` with
    :func:`reeltally.sources.topics.open_topics` to set their location and names. Messages are keyed by
    ``key_field``; feeds without that field are distributed evenly across partitions.
    """
    topics = topics or create_scratch_topics(spark)
    if csv_folder:
        publish_files(spark, csv_folder, topics, partitions, key_field)
    else:
        publish_lines(open_inputs(spark, source), topics, partitions, key_field)
    return (
        union_by_name(*(topic.read() for topic in topics.values()))
        .groupBy("topic", "msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("msg_key").alias("key_count"),
        )
    )


def publish_with_chosen_key(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    keys: Mapping[str, str | None] = RATING_KEYS,
) -> DataFrame:
    """Publish the rating lines with alternative message keys to avoid partition skew from popular movies.

    ``keys`` maps each file-backed topic to its key field, or ``None`` for no key. The messages are returned as text.
    """
    inputs = open_inputs(spark, source)
    output_path = resolve_output_path(spark, output_dir, "topics")

    def publish_to_topic(topic_name: str) -> DataFrame:
        topic = open_topics(spark, output_path, {RATINGS.name: topic_name})[RATINGS]
        publish_lines(inputs, {RATINGS: topic}, key_field=keys[topic_name])
        return format_as_text(topic.read(), RATINGS).drop("msg_value")

    return union_with_label("topic", map_concurrently(spark, keys, publish_to_topic))


def republish_stored_ratings(
    spark: SparkSession, source: Source, *, topics: Topics | None = None
) -> DataFrame:
    """Restore a lost ratings topic from the stored table and return its decoded records for verification."""
    topics = topics or create_scratch_topics(spark)
    publish(
        spark,
        {RATINGS: add_string_fields(open_inputs(spark, source).ratings, RATINGS)},
        topics,
    )
    decoded, _ = store_decoded(
        topics[RATINGS].read(), RATINGS, materialize, keep=["msg_key", "msg_partition"]
    )
    return decoded.withColumn("msg_key", F.col("msg_key").cast("string"))


def _publish_and_read_back(
    spark: SparkSession, source: Source, feed: Feed, topics: Topics | None
) -> DataFrame:
    topic = (topics or create_scratch_topics(spark))[feed]
    publish_lines(open_inputs(spark, source), {feed: topic})
    return format_as_text(topic.read(), feed)
