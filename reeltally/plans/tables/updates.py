"""Jobs that update tables from the topics. Each is safe to rerun with the same ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently
from reeltally.feeds import MOVIES, RATINGS, TAGS, Feed
from reeltally.operators.catalog import (
    SEND_ORDER,
    build_change_history,
    get_latest_records,
)
from reeltally.operators.merging import (
    RATING_KEY,
    get_rating_changes,
    get_latest_ratings,
    find_new_rows,
)
from reeltally.operators.messages import POSITION_COLUMNS, decode
from reeltally.operators.selection import (
    filter_valid_ratings,
    filter_valid_tags,
    drop_null_users,
)
from reeltally.operators.totals import MIN_COUNT, avg_rating, filter_by_rating_count
from reeltally.sources.bookmark import OffsetCheckpoint
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import Inputs, Source, open_inputs
from reeltally.sources.scratch import materialize, resolve_output_path, scratch_scope
from reeltally.sources.tables import AppendTable, UpsertTable
from reeltally.streaming.tag_ledger import TagTotalsStore, union_as_events


def latest_movie_records(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the movies topic into a catalog table with one row per movie.

    The most recently sent record is kept, including its nulls. ``record_count`` is the number of records per movie.
    """
    records = decode(
        open_inputs(spark, source).topic(MOVIES).read(), MOVIES, keep=SEND_ORDER
    )
    return write_table(
        get_latest_records(records),
        resolve_output_path(spark, output_dir, "latest_movies"),
    )


@scratch_scope()
def movie_change_history(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each movie's title and genres, with numbered versions.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current version.
    """
    records = decode(
        open_inputs(spark, source).topic(MOVIES).read(), MOVIES, keep=SEND_ORDER
    )
    return write_table(
        build_change_history(materialize(records)),
        resolve_output_path(spark, output_dir, "movie_history"),
    )


@scratch_scope()
def merge_current_ratings(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ratings topic into a table of the current rating per user and movie.

    The table is seeded from the stored ratings. ``outcome`` records whether a row was 'inserted' or 'updated' from
    the topic, or the stored rating was 'kept'. A late message never overwrites a newer rating.
    """
    inputs = open_inputs(spark, source)
    output_path = resolve_output_path(spark, output_dir, "current_ratings")
    table = UpsertTable(
        spark, output_path, f"{RATINGS.schema}, outcome string", RATING_KEY
    )
    if not table.versions():
        table.commit(
            get_latest_ratings(
                drop_null_users(filter_valid_ratings(inputs.ratings))
            ).withColumn("outcome", F.lit("kept")),
            0,
        )
    checkpoint = OffsetCheckpoint(spark, f"{output_path}/offsets")
    new_records = _read_new_records(inputs, RATINGS, checkpoint)
    table.commit(
        get_rating_changes(table.read(), drop_null_users(new_records)),
        table.next_version(),
    )
    checkpoint.advance({RATINGS: new_records})
    return table.read()


@scratch_scope()
def append_new_tags(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Append and return the rows of the tags topic that are missing from a table seeded from the stored tags."""
    inputs = open_inputs(spark, source)
    output_path = resolve_output_path(spark, output_dir, "all_tags")
    table = AppendTable(spark, output_path, TAGS.schema)
    checkpoint = OffsetCheckpoint(spark, f"{output_path}_offsets")
    if not table.versions():
        table.commit(inputs.tags, 0)
    new_records = _read_new_records(inputs, TAGS, checkpoint)
    appended = table.commit(
        find_new_rows(table.read(), new_records.drop(*POSITION_COLUMNS)),
        table.next_version(),
    )
    checkpoint.advance({TAGS: new_records})
    return appended


@scratch_scope()
def refresh_tag_stats(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Incrementally update the saved tag statistics from the topics. Only the first run reads the stored history.

    ``earlier_count`` is the part of a tag's ``rating_count`` that comes from the stored history alone.
    """
    inputs = open_inputs(spark, source)
    output_path = resolve_output_path(spark, output_dir, "tag_ledger")
    store = TagTotalsStore(spark, output_path)
    checkpoint = OffsetCheckpoint(spark, f"{output_path}/offsets")
    if not store.tag_totals.versions():
        store.add(
            union_as_events(
                filter_valid_ratings(inputs.ratings), filter_valid_tags(inputs.tags)
            ),
            0,
        )
    new_records = map_concurrently(
        spark, (RATINGS, TAGS), lambda feed: _read_new_records(inputs, feed, checkpoint)
    )
    store.add(
        union_as_events(new_records[RATINGS], new_records[TAGS]), checkpoint.next_run()
    )
    checkpoint.advance(new_records)
    baseline = store.tag_totals.read(before=1).select(
        "tag", F.col("rating_count").alias("earlier_count")
    )
    stats = (
        filter_by_rating_count(store.tag_totals.read(), min_count)
        .join(baseline, "tag", "left")
        .fillna(0, "earlier_count")
    )
    return stats.select("tag", "earlier_count", "rating_count", avg_rating())


def _read_new_records(
    inputs: Inputs, feed: Feed, checkpoint: OffsetCheckpoint
) -> DataFrame:
    """Decode the records after the checkpoint, materialized so the result stays stable as the topic grows."""
    return materialize(
        decode(checkpoint.unread(feed, inputs.topic(feed)), feed, keep=POSITION_COLUMNS)
    )
