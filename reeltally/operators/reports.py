"""The three standard reports: top movies, worst tags, and a per-movie breakdown of those tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.catalog import with_titles
from reeltally.operators.ranking import DEFAULT_TOP_N, SortOrder, top_n_per_group
from reeltally.operators.totals import (
    MIN_COUNT,
    compute_exact_tag_movie_totals,
    roll_up,
    filter_by_rating_count,
    with_mean,
)


def top_movie_order() -> SortOrder:
    return [F.desc("avg_rating"), "movie_id"]


def top_title_order() -> SortOrder:
    return [*top_movie_order(), "title"]


def worst_tag_order() -> SortOrder:
    return ["exact_mean", "tag"]


def get_top_movies(
    movie_totals: DataFrame, min_count: int = MIN_COUNT, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` movies by mean rating, among those with more than ``min_count`` ratings."""
    return (
        with_mean(filter_by_rating_count(movie_totals, min_count))
        .orderBy(*top_movie_order())
        .limit(n)
    )


def get_top_titles(
    movie_totals: DataFrame,
    movies: DataFrame,
    min_count: int = MIN_COUNT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return :func:`get_top_movies` with titles. A movie with two catalog entries takes two of the ``n`` rows."""
    top_movies = get_top_movies(movie_totals, min_count, n)
    # Filter with a broadcast semi join to avoid shuffling the full catalog.
    catalog_matches = movies.join(F.broadcast(top_movies), "movie_id", "left_semi")
    titles = top_n_per_group(catalog_matches, ["movie_id"], ["title"], n)
    report = top_movies.join(titles, "movie_id", "left").select(
        "movie_id", "title", "rating_count", "avg_rating"
    )
    return report.orderBy(*top_title_order()).limit(n)


def get_worst_tags(
    tag_movie_totals: DataFrame, min_count: int = MIN_COUNT, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``n`` tags with the lowest mean rating, among those with more than ``min_count`` tag-rating pairs.

    Expects exact totals by tag and movie.
    """
    return (
        with_mean(filter_by_rating_count(roll_up(tag_movie_totals, "tag"), min_count))
        .orderBy(*worst_tag_order())
        .limit(n)
    )


def filter_to_report_tags(df: DataFrame, tag_report: DataFrame) -> DataFrame:
    """Keep rows whose tag is in ``tag_report``, the small result of :func:`get_worst_tags`."""
    return df.join(F.broadcast(tag_report.select("tag")), "tag", "left_semi").select(
        *df.columns
    )


def build_tag_breakdown(
    tag_movie_totals: DataFrame, tag_report: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the title, rating count and mean of every rated movie for each tag from :func:`get_worst_tags`."""
    breakdown = with_titles(
        with_mean(filter_to_report_tags(tag_movie_totals, tag_report)), movies
    )
    return breakdown.select("tag", "movie_id", "title", "rating_count", "avg_rating")


def get_worst_tag_uses(
    ratings: DataFrame,
    tags: DataFrame,
    min_count: int = MIN_COUNT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the rows of ``tags`` whose tag is in :func:`get_worst_tags`, including rows for unrated movies."""
    return filter_to_report_tags(
        tags,
        get_worst_tags(compute_exact_tag_movie_totals(ratings, tags), min_count, n),
    )
