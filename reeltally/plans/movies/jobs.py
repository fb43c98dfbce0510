"""Movie and genre rankings and trends. Ratings are not deduplicated unless a job says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators import movie_stats
from reeltally.operators.catalog import movie_genres, with_titles
from reeltally.operators.merging import get_latest_ratings
from reeltally.operators.overlap import MIN_COMMON_USERS, find_similar_movies
from reeltally.operators.ranking import DEFAULT_TOP_N
from reeltally.operators.reports import top_movie_order, get_top_movies
from reeltally.operators.selection import (
    filter_valid_event_times,
    filter_finite_ratings,
    get_user_movie_pairs,
    filter_valid_ratings,
    filter_user_ratings,
)
from reeltally.operators.totals import MIN_COUNT, aggregate_ratings, with_mean
from reeltally.sources.inputs import Source, open_inputs
from reeltally.sources.scratch import materialize

_MOVIE_STATS_COLUMNS = ("movie_id", "title", "rating_count", "avg_rating")


def movie_rating_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the title, rating count and mean rating of every rated movie, with no minimum count.

    Duplicate catalog entries produce duplicate rows. Movies missing from the catalog have a null title.
    """
    inputs = open_inputs(spark, source)
    stats = with_mean(
        aggregate_ratings(filter_valid_ratings(inputs.ratings), "movie_id")
    )
    return with_titles(stats, inputs.movies).select(*_MOVIE_STATS_COLUMNS)


def top_movies_one_vote_each(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = 30,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank movies using only each user's latest rating per movie, so repeat ratings add no weight.

    A movie needs more than ``min_count`` deduplicated ratings. It appears once, with the title that sorts first.
    """
    inputs = open_inputs(spark, source)
    top_movies = get_top_movies(
        aggregate_ratings(
            get_latest_ratings(filter_user_ratings(inputs.ratings)), "movie_id"
        ),
        min_count,
        places,
    )
    catalog_entries = inputs.movies.join(
        F.broadcast(top_movies), "movie_id", "left_semi"
    )
    titles = catalog_entries.groupBy("movie_id").agg(F.min("title").alias("title"))
    return (
        top_movies.join(titles, "movie_id", "left")
        .select(*_MOVIE_STATS_COLUMNS)
        .orderBy(*top_movie_order())
        .limit(places)
    )


def weighted_movie_ranking(
    spark: SparkSession, source: Source, *, prior_weight: float = 10
) -> DataFrame:
    """Rank all rated movies by Bayesian mean, which needs no minimum rating count.

    The ``score`` is the mean that a movie would have with ``prior_weight`` additional ratings at the global mean.
    """
    return movie_stats.rank_by_bayesian_mean(
        filter_finite_ratings(open_inputs(spark, source).ratings), prior_weight
    )


def top_movies_per_genre(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top movies in each genre by mean rating.

    A movie needs more than ``min_count`` ratings, and is ranked in every genre listed in any of its catalog entries.
    """
    inputs = open_inputs(spark, source)
    return movie_stats.get_top_movies_per_genre(
        filter_finite_ratings(inputs.ratings),
        movie_genres(inputs.movies),
        min_count,
        places,
    )


def genre_ratings_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate rating count, distinct raters, distinct movies and mean rating by genre and UTC year.

    The ``year_label`` is 'unknown' for ratings without a valid event time, and 'all' for a genre's total.
    """
    inputs = open_inputs(spark, source)
    return movie_stats.aggregate_by_genre_and_year(
        filter_finite_ratings(inputs.ratings), movie_genres(inputs.movies)
    )


def movie_rating_spread(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Summarize each movie's rating distribution: exact median, standard deviation, and low and high ratings.

    Ratings <= 2 are low and ratings >= 4 are high. A movie needs more than ``min_count`` ratings.
    """
    return movie_stats.compute_rating_spread(
        filter_finite_ratings(open_inputs(spark, source).ratings), min_count
    )


def monthly_movie_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each movie's rating count and mean per UTC month, along with their cumulative values."""
    return movie_stats.compute_monthly_trend(
        filter_valid_event_times(
            filter_finite_ratings(open_inputs(spark, source).ratings)
        )
    )


def rating_bursts(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = MIN_COUNT,
    prior_days: int = 28,
    factor: float = 5,
) -> DataFrame:
    """Detect spikes in a movie's daily rating count, which may indicate vote brigading.

    A day is flagged if its count exceeds both ``min_count`` and ``factor`` times the daily rate over ``prior_days``.
    """
    ratings = filter_valid_event_times(
        filter_finite_ratings(open_inputs(spark, source).ratings)
    )
    return movie_stats.detect_rating_bursts(ratings, min_count, prior_days, factor)


def similar_movies_by_raters(
    spark: SparkSession,
    source: Source,
    *,
    min_common: int = MIN_COMMON_USERS,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Find each movie's exact nearest neighbours by the cosine similarity of their rater sets.

    Two movies need at least ``min_common`` raters in common. All users are included, and rating values are ignored.
    """
    return find_similar_movies(
        materialize(get_user_movie_pairs(open_inputs(spark, source).ratings)),
        places,
        min_common,
    )
