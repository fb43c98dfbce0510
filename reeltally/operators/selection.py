"""Row filters for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.epochs import is_plausible_epoch
from reeltally.functions.numbers import is_finite


def filter_valid_movies(movies: DataFrame) -> DataFrame:
    """Keep catalog entries with a non-null movie ID, matching the decoder's validation."""
    return movies.filter(F.col("movie_id").isNotNull())


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a movie ID and a non-null, non-NaN rating (possibly infinite), matching the decoder's validation."""
    return ratings.filter(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a movie ID and a finite rating."""
    return ratings.filter(F.col("movie_id").isNotNull() & is_finite(F.col("rating")))


def filter_user_ratings(ratings: DataFrame) -> DataFrame:
    """Keep finite ratings that have both a user ID and a movie ID."""
    return drop_null_users(filter_finite_ratings(ratings))


def get_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs from :func:`filter_user_ratings`."""
    return filter_user_ratings(ratings).select("user_id", "movie_id").distinct()


def filter_valid_tags(tags: DataFrame) -> DataFrame:
    """Keep rows with a movie ID and a non-null tag (possibly empty), matching the decoder's validation."""
    return tags.filter(F.col("movie_id").isNotNull() & F.col("tag").isNotNull())


def drop_null_users(events: DataFrame) -> DataFrame:
    return events.filter(F.col("user_id").isNotNull())


def filter_valid_event_times(events: DataFrame) -> DataFrame:
    """Keep events whose ``event_epoch`` is a plausible timestamp."""
    return events.filter(is_plausible_epoch(F.col("event_epoch")))


def split_by_time(events: DataFrame, cutoff_epoch: int) -> tuple[DataFrame, DataFrame]:
    """Split events into those before ``cutoff_epoch`` or with a null timestamp, and those at or after it."""
    is_at_or_after_cutoff = F.col("event_epoch") >= cutoff_epoch
    return events.filter(
        F.col("event_epoch").isNull() | ~is_at_or_after_cutoff
    ), events.filter(is_at_or_after_cutoff)
