"""Rating counts and sums, used to compute all mean ratings.

A tag's rating is defined by pairing each of its uses with each rating of the same movie. The number of pairs grows
quadratically with a movie's popularity, so they are never materialized: a tag used k times on a movie with n ratings
summing to s has k * n pairs summing to k * s.

In floating point, (k * s) / (k * n) can differ from s / n in the last bit, which would break ties incorrectly. Totals
used for ranking therefore also include a decimal ``exact_sum``, which these functions preserve when present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import skew_join

MIN_COUNT = 10

EXACT_TOTALS_SCHEMA = (
    "rating_count bigint, rating_sum double, exact_sum decimal(38, 12)"
)

_MOVIE_SUM_TYPE = "decimal(25, 12)"


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``rating_count`` and ``rating_sum`` for each group."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def with_exact_sum(totals: DataFrame) -> DataFrame:
    """Add ``exact_sum`` to per-movie totals. It is null if the sum is infinite or overflows the decimal type."""
    return totals.withColumn("exact_sum", F.col("rating_sum").try_cast(_MOVIE_SUM_TYPE))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *sum_columns(
            "rating_count", "rating_sum", *{"exact_sum"}.intersection(totals.columns)
        )
    )


def avg_rating() -> Column:
    """Return the mean rating expression, ``rating_sum / rating_count``."""
    return (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating")


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``avg_rating`` and, if present, ``exact_sum`` with ``exact_mean`` for ranking."""
    means = totals.select("*", avg_rating()).drop("rating_sum")
    if "exact_sum" not in totals.columns:
        return means
    # The two means diverge only if exact_sum omits a value that could not be cast to decimal.
    decimal_mean = (F.col("exact_sum") / F.col("rating_count")).cast("double")
    exact_mean = F.when(
        F.abs(decimal_mean - F.col("avg_rating")) < 1e-6, decimal_mean
    ).otherwise(F.col("avg_rating"))
    return means.withColumn("exact_mean", exact_mean).drop("exact_sum")


def filter_by_rating_count(totals: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep groups with more than ``min_count`` ratings, since means of small samples are unreliable."""
    return totals.filter(F.col("rating_count") > min_count)


def count_tag_uses(tags: DataFrame) -> DataFrame:
    """Count rows per (tag, movie) as ``tag_uses``."""
    return tags.groupBy("tag", "movie_id").agg(F.count("*").alias("tag_uses"))


def compute_pair_totals(tag_uses: DataFrame, movie_totals: DataFrame) -> DataFrame:
    """Compute the count and rating sum of tag-rating pairs for each tag and rated movie."""
    weighted_totals = {
        name: F.col("tag_uses") * F.col(name) for name in ("rating_count", "rating_sum")
    }
    if "exact_sum" in movie_totals.columns:
        weighted_totals["exact_sum"] = F.col("tag_uses").try_cast(
            "decimal(12)"
        ) * F.col("exact_sum").try_cast(_MOVIE_SUM_TYPE)
    return skew_join(tag_uses, movie_totals, "movie_id").withColumns(weighted_totals)


def compute_tag_movie_totals(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate cleaned ratings and tags with :func:`compute_pair_totals`. Duplicates in both inputs are counted."""
    return compute_pair_totals(
        count_tag_uses(tags), aggregate_ratings(ratings, "movie_id")
    )


def compute_exact_tag_movie_totals(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute the same totals as :func:`compute_tag_movie_totals`, plus ``exact_sum``."""
    return compute_pair_totals(
        count_tag_uses(tags), with_exact_sum(aggregate_ratings(ratings, "movie_id"))
    )


def tag_totals(tag_movie_totals: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_pair_totals` output into each tag's rated movie count, pair count and rating sum."""
    return tag_movie_totals.groupBy("tag").agg(
        F.count("*").alias("movie_count"), *sum_columns("rating_count", "rating_sum")
    )
