"""Streaming jobs that process all available data, stop, and return their current result.

A later run with the same ``output_dir`` resumes from the last checkpoint. Pass a trigger interval such as
``every="1 minute"`` to keep a job running instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import ALL_COLUMNS, FEEDS, MOVIES, RATINGS, TAGS, Feed
from reeltally.operators.joins import union_with_label
from reeltally.operators.messages import POSITION_COLUMNS, format_as_text
from reeltally.sources.inputs import Source, open_inputs
from reeltally.sources.scratch import resolve_output_path
from reeltally.sources.topics import Topics, open_topics
from reeltally.streaming.activity import TagRatingMatcher, UserSessions
from reeltally.streaming.consumer import await_all
from reeltally.streaming.ingest import (
    CatalogUpsert,
    Deduplicator,
    LinePublisher,
    TopicIngest,
)
from reeltally.streaming.rankings import (
    DailyGenreRatings,
    TopRatedMovies,
    TrendingMovies,
    WorstRatedTags,
)

log = logging.getLogger(__name__)


def stream_publish_rating_files(
    spark: SparkSession,
    source: Source,
    *,
    topics: Topics | None = None,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream new rating lines to the ratings topic and return its messages as text.

    Across restarts, delivery is exactly-once for file-backed topics and at-least-once for Kafka.
    """
    output_path = resolve_output_path(spark, output_dir, "rating_publisher")
    topic = (topics or open_topics(spark, f"{output_path}/topics"))[RATINGS]
    lines = open_inputs(spark, source).line_stream(RATINGS)
    return format_as_text(
        LinePublisher(spark, output_path, RATINGS, topic).run(lines, every=every),
        RATINGS,
    ).drop("msg_value")


def stream_ingest_topics(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each topic's decoded records to a typed table and return the union of the three tables."""
    output_path = resolve_output_path(spark, output_dir, "ingested")
    jobs = [TopicIngest(spark, f"{output_path}/{feed.name}", feed) for feed in FEEDS]
    await_all(
        job.start(*_read_topic_streams(spark, source, job.feed), every=every)
        for job in jobs
    )
    for job in jobs:
        log.info(
            "Ingested %s: %d raw records, %d decoded",
            job.feed.name,
            job.counts.raw,
            job.counts.decoded,
        )
    ingested = union_with_label("topic", {job.feed.name: job.result() for job in jobs})
    return ingested.select("topic", *POSITION_COLUMNS, *ALL_COLUMNS)


def stream_dedupe_ratings(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the ratings topic into a table, dropping duplicates such as those from producer retries.

    Records are deduplicated on all four decoded columns, regardless of how far apart they arrive.
    """
    job = Deduplicator(
        spark, resolve_output_path(spark, output_dir, "distinct_ratings"), RATINGS
    )
    return job.run(*_read_topic_streams(spark, source, RATINGS), every=every)


def stream_upsert_movie_catalog(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the movies topic into a table with one row per movie, seeded from the stored catalog.

    ``updated_at`` is the message timestamp of the latest record, or null if the seeded row has not been updated.
    """
    job = CatalogUpsert(spark, resolve_output_path(spark, output_dir, "live_catalog"))
    job.seed(open_inputs(spark, source).movies)
    return job.run(*_read_topic_streams(spark, source, MOVIES), every=every)


def stream_top_rated_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a ranking of the top-rated movies, saved after every micro-batch.

    The result includes all movies with more than 10 ratings, with ``top_place`` set for the top five.
    """
    job = TopRatedMovies(
        spark, resolve_output_path(spark, output_dir, "live_movie_stats")
    )
    return job.run(*_read_topic_streams(spark, source, RATINGS), every=every)


def stream_worst_rated_tags(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a ranking of the worst-rated tags from the ratings and tags topics, saved after every micro-batch.

    The result includes all tags with more than 10 ratings, with ``worst_place`` set for the bottom five.
    """
    job = WorstRatedTags(
        spark, resolve_output_path(spark, output_dir, "live_tag_stats")
    )
    return job.run(*_read_topic_streams(spark, source, RATINGS, TAGS), every=every)


def stream_trending_movies(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the five most-rated movies in each seven-day window, sliding by one day.

    A late rating updates the windows that contain its event time.
    """
    job = TrendingMovies(
        spark, resolve_output_path(spark, output_dir, "trending_movies")
    )
    return job.run(*_read_topic_streams(spark, source, RATINGS), every=every)


def stream_daily_genre_ratings(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the rating count and mean per genre and UTC event date.

    Genres come from the stored catalog. Movies with no genre are grouped under '(unknown)'.
    """
    output_path = resolve_output_path(spark, output_dir, "daily_genre_ratings")
    job = DailyGenreRatings(spark, output_path, open_inputs(spark, source).movies)
    return job.run(*_read_topic_streams(spark, source, RATINGS), every=every)


def stream_match_tags_to_ratings(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join tags to ratings on user and movie where their event times are at most an hour apart.

    Either side may arrive first. ``lag_seconds`` is negative if the tag's event time precedes the rating's.
    """
    job = TagRatingMatcher(
        spark, resolve_output_path(spark, output_dir, "tag_rating_matches")
    )
    return job.run(*_read_topic_streams(spark, source, TAGS, RATINGS), every=every)


def stream_user_sessions(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of more than 30 minutes.

    Open sessions are included, and a late rating may merge two sessions.
    """
    job = UserSessions(spark, resolve_output_path(spark, output_dir, "user_sessions"))
    return job.run(*_read_topic_streams(spark, source, RATINGS), every=every)


def _read_topic_streams(
    spark: SparkSession, source: Source, *feeds: Feed
) -> list[DataFrame]:
    inputs = open_inputs(spark, source)
    return [inputs.topic(feed).read_stream() for feed in feeds]
