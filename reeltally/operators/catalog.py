"""Movie catalog transformations: titles, genres, and change history from the movie topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.text import split_genres, primary_genre
from reeltally.operators.joins import lookup, skew_join
from reeltally.operators.partitioning import spread
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from reeltally.operators.selection import filter_valid_movies
from reeltally.sources.scratch import ScratchTable

# The order in which the records of one movie took effect.
SEND_ORDER = ("msg_time", "msg_offset", "msg_partition")


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join titles, returning each row once per matching catalog entry, or once with a null ``title``."""
    titles = filter_valid_movies(movies).select("movie_id", "title")
    # Spark cannot split the right side of a left outer join, where a movie with many entries would cause skew.
    entry_counts = titles.groupBy("movie_id").agg(F.count("*").alias("_entries"))
    unmatched = (
        skew_join(df, entry_counts, "movie_id", "left")
        .filter(F.col("_entries").isNull())
        .drop("_entries")
    )
    return skew_join(df, titles, "movie_id").unionByName(
        unmatched, allowMissingColumns=True
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` and ``genre`` pairs across all catalog entries."""
    exploded = filter_valid_movies(movies).select(
        "movie_id", F.explode(split_genres(F.col("genres"))).alias("genre")
    )
    return (
        exploded.withColumn("genre", F.trim("genre"))
        .filter(F.col("genre") != "")
        .distinct()
    )


def explode_by_genre(df: DataFrame, genres: DataFrame, partition_key: str) -> DataFrame:
    """Explode each row into one per ``genre`` of its movie, dropping ``movie_id``.

    Rows are shuffled by ``partition_key`` with one genre array each and exploded afterwards. ``df`` is read twice.
    """
    genre_lists = genres.groupBy("movie_id").agg(
        F.collect_list("genre").alias("genres")
    )
    catalog = ScratchTable(
        genre_lists, length=F.zeroifnull(F.ceil(F.avg(F.size("genres"))))
    )
    with_genres = lookup(df, catalog.rows, "movie_id").drop("movie_id")
    partitioned = spread(
        with_genres, df.count() * catalog.metrics["length"], partition_key
    )
    return partitioned.withColumn("genre", F.explode("genres")).drop("genres")


def primary_genres(movies: DataFrame) -> DataFrame:
    """Return the first-listed ``genre`` of each movie that has one, taking the minimum if its entries conflict."""
    genres = (
        filter_valid_movies(movies)
        .select("movie_id", primary_genre(F.col("genres")).alias("genre"))
        .dropna()
    )
    return genres.groupBy("movie_id").agg(F.min("genre").alias("genre"))


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep each movie's first catalog entry, ordered by title and then genres, with nulls last."""
    order = [F.asc_nulls_last("title"), F.asc_nulls_last("genres")]
    return top_n_per_group(filter_valid_movies(movies), ["movie_id"], order, 1).drop(
        "place"
    )


def _record_struct() -> Column:
    return F.struct(*SEND_ORDER, "title", "genres")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each movie's latest decoded record and its record count. Supports batch and streaming input."""
    latest = records.groupBy("movie_id").agg(
        F.max(_record_struct()).alias("latest"), F.count("*").alias("record_count")
    )
    return latest.select(
        "movie_id", "latest.title", "latest.genres", "latest.msg_time", "record_count"
    )


def build_change_history(records: DataFrame) -> DataFrame:
    """Build each movie's numbered versions and validity periods (SCD Type 2), skipping unchanged records."""
    with_previous = with_running_aggregates(
        records, ["movie_id"], SEND_ORDER, previous=max_before(_record_struct())
    )
    previous = F.col("previous")
    is_unchanged = (
        previous.isNotNull()
        & previous["title"].eqNullSafe(F.col("title"))
        & previous["genres"].eqNullSafe(F.col("genres"))
    )
    versions = with_running_aggregates(
        with_previous.filter(~is_unchanged).drop("previous"),
        ["movie_id"],
        SEND_ORDER,
        earlier_versions=sum_before(F.lit(1)),
        valid_to=min_after(F.col("msg_time")),
    )
    version_no = (F.col("earlier_versions") + 1).cast("int").alias("version_no")
    return versions.select(
        "movie_id",
        version_no,
        "title",
        "genres",
        F.col("msg_time").alias("valid_from"),
        "valid_to",
    )
