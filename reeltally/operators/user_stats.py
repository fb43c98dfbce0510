"""User statistics. All functions expect a non-null ``user_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.epochs import utc_month
from reeltally.operators.catalog import explode_by_genre
from reeltally.operators.joins import union_by_name
from reeltally.operators.partitioning import spread
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.totals import aggregate_ratings
from reeltally.sources.scratch import materialize


def count_user_movies_per_genre(user_movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute ``movie_count`` per user and genre, partitioned by user.

    ``user_movies`` must hold distinct (user, movie) pairs and should be cheap to read more than once.
    """
    user_genres = explode_by_genre(
        user_movies.select("user_id", "movie_id"), genres, "user_id"
    )
    return user_genres.groupBy("user_id", "genre").agg(
        F.count("*").alias("movie_count")
    )


def build_activity_profiles(
    ratings: DataFrame, tags: DataFrame, genres: DataFrame
) -> DataFrame:
    """Return activity counts, mean rating and top genre by movie count for each user who rated or tagged."""
    rating_count = ratings.count()
    user_movie_totals = materialize(
        aggregate_ratings(
            spread(ratings, rating_count, "user_id", "movie_id"), "user_id", "movie_id"
        )
    )
    ranked_genres = top_n_per_group(
        count_user_movies_per_genre(user_movie_totals, genres),
        ["user_id"],
        [F.desc("movie_count"), "genre"],
        1,
    )
    tag_counts = tags.groupBy("user_id").agg(F.count("*").alias("tag_count"))
    activity = (
        spread(
            union_by_name(user_movie_totals, tag_counts),
            rating_count + tags.count(),
            "user_id",
        )
        .groupBy("user_id")
        .agg(
            F.zeroifnull(F.sum("rating_count")).alias("rating_count"),
            F.count("movie_id").alias("movie_count"),
            F.zeroifnull(F.sum("tag_count")).alias("tag_count"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
        )
    )
    top_genres = materialize(
        ranked_genres.select("user_id", F.col("genre").alias("top_genre"))
    )
    return activity.join(top_genres, "user_id", "left")


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month of each user's first timestamped rating.

    Both windows have one row per month, so their partition sizes are bounded by the date range.
    """
    user_months = ratings.select(
        "user_id", utc_month(F.col("event_epoch")).alias("month")
    ).distinct()
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
