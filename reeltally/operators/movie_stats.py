"""Movie and genre statistics. All functions expect finite ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.epochs import is_plausible_epoch, utc_day, utc_month
from reeltally.functions.numbers import round_score
from reeltally.operators.catalog import explode_by_genre
from reeltally.operators.joins import skew_join
from reeltally.operators.ranking import add_global_row_number, top_n_per_group
from reeltally.operators.reports import top_movie_order
from reeltally.operators.running import sum_before, with_running_aggregates
from reeltally.operators.selection import drop_null_users
from reeltally.operators.totals import (
    avg_rating,
    aggregate_ratings,
    roll_up,
    sum_columns,
    filter_by_rating_count,
    with_mean,
)
from reeltally.sources.scratch import ScratchTable

LOW_RATING, HIGH_RATING = 2.0, 4.0


def rank_by_bayesian_mean(ratings: DataFrame, prior_weight: float) -> DataFrame:
    """Rank all movies by Bayesian mean, adding ``prior_weight`` pseudo-ratings at the global mean to each."""
    totals = ScratchTable(
        aggregate_ratings(ratings, "movie_id"),
        mean=F.sum("rating_sum") / F.sum("rating_count"),
    )
    prior_sum = F.lit(totals.metrics["mean"]) * prior_weight
    score = (F.col("rating_sum") + prior_sum) / (F.col("rating_count") + prior_weight)
    scored = totals.rows.select(
        "movie_id", "rating_count", avg_rating(), score.alias("score")
    )
    return add_global_row_number(
        scored.withColumn("best_first", -round_score("score")),
        ["best_first", "movie_id"],
    ).drop("best_first")


def get_top_movies_per_genre(
    ratings: DataFrame, genres: DataFrame, min_count: int, n: int
) -> DataFrame:
    """Return each genre's top ``n`` movies by mean rating, among those with more than ``min_count`` ratings."""
    movies = with_mean(
        filter_by_rating_count(aggregate_ratings(ratings, "movie_id"), min_count)
    )
    ranked = top_n_per_group(
        skew_join(genres, movies, "movie_id"), ["genre"], top_movie_order(), n
    )
    return ranked.select("genre", "place", "movie_id", "rating_count", "avg_rating")


def aggregate_by_genre_and_year(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute rating, user and movie counts and the mean rating per genre and ``year_label``.

    The label is a year, 'unknown' or 'all'. Only the distinct user count requires exploding individual ratings by
    genre. The other metrics are pre-aggregated by movie and year.
    """
    epoch = F.col("event_epoch")
    ratings_with_year = ratings.withColumn(
        "year", F.when(is_plausible_epoch(epoch), F.year(utc_day(epoch)))
    )
    year_labels = F.explode(
        F.array(
            F.coalesce(F.col("year").cast("string"), F.lit("unknown")), F.lit("all")
        )
    )
    group_keys = ["genre", "year_label"]

    movie_years = aggregate_ratings(ratings_with_year, "movie_id", "year").withColumn(
        "year_label", year_labels
    )
    totals = (
        skew_join(roll_up(movie_years, "movie_id", "year_label"), genres, "movie_id")
        .groupBy(*group_keys)
        .agg(
            *sum_columns("rating_count", "rating_sum"),
            F.count("*").alias("movie_count"),
        )
    )
    user_genre_years = explode_by_genre(
        drop_null_users(ratings_with_year).select("user_id", "movie_id", "year"),
        genres,
        "user_id",
    ).distinct()
    user_genre_labels = user_genre_years.select(
        "user_id", "genre", year_labels.alias("year_label")
    ).distinct()
    users_per_group = user_genre_labels.groupBy(*group_keys).count()
    user_count = F.zeroifnull("count").alias("user_count")
    return totals.join(users_per_group, group_keys, "left").select(
        *group_keys, "rating_count", user_count, "movie_count", avg_rating()
    )


def compute_rating_spread(ratings: DataFrame, min_count: int) -> DataFrame:
    """Compute each movie's exact median, sample standard deviation, and counts of low and high ratings.

    All four are derived from a per-movie histogram to avoid collecting a movie's individual ratings.
    """
    rating = F.col("rating")
    frequency = F.col("count")
    histogram = ratings.groupBy("movie_id", "rating").count()
    histogram = with_running_aggregates(
        histogram, ["movie_id"], ["rating"], below=sum_before(frequency)
    )
    totals = histogram.groupBy("movie_id").agg(
        F.sum(frequency).alias("rating_count"),
        F.sum(rating * frequency).alias("rating_sum"),
    )
    rating_count = F.col("rating_count")

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, rating))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    median_position = (rating_count - 1) / 2
    squared_deviations = F.sum(frequency * F.pow(rating - F.col("avg_rating"), 2))
    return (
        skew_join(
            histogram, with_mean(filter_by_rating_count(totals, min_count)), "movie_id"
        )
        .groupBy("movie_id", "rating_count")
        .agg(
            (
                (value_at(F.floor(median_position)) + value_at(F.ceil(median_position)))
                / 2
            ).alias("median_rating"),
            F.sqrt(F.try_divide(squared_deviations, rating_count - 1)).alias(
                "stddev_rating"
            ),
            count_where(rating <= LOW_RATING).alias("low_count"),
            count_where(rating >= HIGH_RATING).alias("high_count"),
        )
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each movie's monthly and cumulative rating count and mean. Expects valid event times.

    The window runs over monthly totals, so its size is bounded by the number of months, even for popular movies.
    """
    monthly_totals = aggregate_ratings(
        ratings, "movie_id", utc_month(F.col("event_epoch")).alias("month_start")
    )
    cumulative_window = (
        Window.partitionBy("movie_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_count = F.sum("rating_count").over(cumulative_window)
    return monthly_totals.select(
        "movie_id",
        "month_start",
        "rating_count",
        avg_rating(),
        running_count.alias("running_count"),
        (F.sum("rating_sum").over(cumulative_window) / running_count).alias(
            "running_avg"
        ),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_count: int, lookback_days: int, factor: float
) -> DataFrame:
    """Find days when a movie's rating count exceeds both ``min_count`` and ``factor`` times its trailing daily average.

    Expects valid event times.
    """
    daily_totals = aggregate_ratings(
        ratings, "movie_id", utc_day(F.col("event_epoch")).alias("event_day")
    )
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    prior_count = F.sum("rating_count").over(lookback_window)
    with_baseline = daily_totals.withColumn(
        "day_number", F.unix_date("event_day")
    ).select(
        "movie_id",
        "event_day",
        "rating_count",
        avg_rating(),
        F.coalesce(prior_count, F.lit(0)).alias("prior_count"),
        (F.sum("rating_sum").over(lookback_window) / prior_count).alias("prior_avg"),
    )
    return filter_by_rating_count(with_baseline, min_count).filter(
        F.col("rating_count") * lookback_days > F.col("prior_count") * factor
    )
