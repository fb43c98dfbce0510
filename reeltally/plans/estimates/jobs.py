"""Sketches, approximate nearest neighbours and random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import RATINGS
from reeltally.operators import sketches
from reeltally.operators.joins import union_by_name
from reeltally.operators.messages import decode
from reeltally.operators.ranking import DEFAULT_TOP_N
from reeltally.operators.sampling import sample_per_group
from reeltally.operators.selection import (
    filter_valid_event_times,
    filter_finite_ratings,
    filter_valid_tags,
    filter_user_ratings,
    drop_null_users,
)
from reeltally.operators.tag_similarity import NUM_ORDERINGS, find_similar_by_tags
from reeltally.sources.inputs import Source, open_inputs


def approx_movie_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Count each movie's ratings exactly and estimate its distinct raters to within about 2%."""
    return sketches.estimate_movie_audiences(
        filter_user_ratings(open_inputs(spark, source).ratings)
    )


def approx_tag_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct raters across each tag's movies, to within about 2%."""
    inputs = open_inputs(spark, source)
    return sketches.estimate_tag_audiences(
        filter_user_ratings(inputs.ratings), filter_valid_tags(inputs.tags)
    )


def approx_monthly_active_users(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Estimate the number of users who rated or tagged in a rolling window of ``days``, to within about 1%."""
    inputs = open_inputs(spark, source)
    return sketches.estimate_active_users(
        filter_valid_event_times(
            drop_null_users(union_by_name(inputs.ratings, inputs.tags))
        ),
        days,
    )


def approx_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily quantiles of producer lag, in seconds from a rating's event time to its message time.

    Each quantile is an observed delay, with a rank error of at most 0.05% of the day's records.
    """
    records = open_inputs(spark, source).topic(RATINGS).read()
    return sketches.estimate_arrival_delays(
        filter_valid_event_times(decode(records, RATINGS, keep=["msg_time"]))
    )


def approx_frequent_tags(
    spark: SparkSession, source: Source, *, min_share: float = 0.0045
) -> DataFrame:
    """Find tags that account for at least ``min_share`` of all uses, without shuffling every distinct tag."""
    return sketches.find_frequent_tags(
        filter_valid_tags(open_inputs(spark, source).tags), min_share
    )


def approx_similar_movies_by_tags(
    spark: SparkSession,
    source: Source,
    *,
    min_tags: int = 3,
    places: int = DEFAULT_TOP_N,
    orderings: int = NUM_ORDERINGS,
) -> DataFrame:
    """Find similar movies by the Jaccard similarity of their tag sets, for movies with at least ``min_tags`` tags.

    The candidate search is approximate, but each reported ``similarity`` is exact. Increasing ``orderings`` improves
    recall, and larger catalogs need a higher value.
    """
    return find_similar_by_tags(
        filter_valid_tags(open_inputs(spark, source).tags),
        places,
        min_tags,
        orderings=orderings,
    )


def sample_ratings_per_movie(
    spark: SparkSession, source: Source, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``size`` ratings per movie for spot checks.

    Sampling is uniform, and deterministic for the same input rows and ``seed``.
    """
    return sample_per_group(
        filter_finite_ratings(open_inputs(spark, source).ratings),
        ["movie_id"],
        size,
        seed,
    )
