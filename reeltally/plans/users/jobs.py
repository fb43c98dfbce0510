"""Jobs that compute user activity profiles and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import user_stats
from reeltally.operators.catalog import movie_genres
from reeltally.operators.selection import (
    filter_valid_event_times,
    filter_valid_tags,
    filter_user_ratings,
    drop_null_users,
)
from reeltally.sources.inputs import Source, open_inputs


def user_activity_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute activity counts, mean rating and top genre for every user who rated or tagged a movie.

    ``top_genre`` is the genre in which the user rated the most distinct movies.
    """
    inputs = open_inputs(spark, source)
    tags = drop_null_users(filter_valid_tags(inputs.tags))
    return user_stats.build_activity_profiles(
        filter_user_ratings(inputs.ratings), tags, movie_genres(inputs.movies)
    )


def user_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention, with users grouped into cohorts by the UTC month of their first rating.

    ``retention`` is the fraction of a cohort that rated a movie ``months_since`` months later.
    """
    return user_stats.compute_cohort_retention(
        filter_valid_event_times(
            filter_user_ratings(open_inputs(spark, source).ratings)
        )
    )
