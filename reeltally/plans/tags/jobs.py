"""Jobs that compute tag rating and usage statistics.

Unless a job states otherwise, tags are matched exactly, the empty string is a valid tag, and a tag applied to a
movie k times counts each of that movie's ratings k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import tag_stats
from reeltally.operators.catalog import movie_genres
from reeltally.operators.ranking import DEFAULT_TOP_N
from reeltally.operators.reports import get_worst_tag_uses
from reeltally.operators.selection import (
    filter_valid_event_times,
    filter_finite_ratings,
    filter_valid_ratings,
    filter_valid_tags,
)
from reeltally.operators.totals import (
    MIN_COUNT,
    compute_exact_tag_movie_totals,
    compute_tag_movie_totals,
    tag_totals,
    filter_by_rating_count,
    with_mean,
)
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import Source, open_inputs
from reeltally.sources.scratch import resolve_output_path


def tag_rating_stats(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute each tag's mean rating across its movies, for tags with more than ``min_count`` ratings."""
    inputs = open_inputs(spark, source)
    tag_movie_totals = compute_tag_movie_totals(
        filter_valid_ratings(inputs.ratings), filter_valid_tags(inputs.tags)
    )
    return with_mean(filter_by_rating_count(tag_totals(tag_movie_totals), min_count))


def tag_movie_stats(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write a breakdown of each tag's mean by rated movie: usage count, rating count and mean rating."""
    inputs = open_inputs(spark, source)
    tag_movie_totals = compute_tag_movie_totals(
        filter_valid_ratings(inputs.ratings), filter_valid_tags(inputs.tags)
    )
    return write_table(
        with_mean(tag_movie_totals),
        resolve_output_path(spark, output_dir, "tag_movie_stats"),
    )


def worst_tag_uses(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the stored rows of the worst-rated tags, including duplicates, for moderator review."""
    inputs = open_inputs(spark, source)
    return get_worst_tag_uses(
        filter_valid_ratings(inputs.ratings),
        filter_valid_tags(inputs.tags),
        min_count,
        places,
    )


def cleaned_tag_stats(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute tag rating statistics after normalizing case and whitespace and deduplicating tags per movie.

    Blank tags are dropped. Accents and Unicode forms are not normalized.
    """
    inputs = open_inputs(spark, source)
    tag_movie_totals = compute_tag_movie_totals(
        filter_finite_ratings(inputs.ratings),
        tag_stats.normalize_tags(filter_valid_tags(inputs.tags)),
    )
    return with_mean(filter_by_rating_count(tag_totals(tag_movie_totals), min_count))


def worst_tags_per_genre(
    spark: SparkSession,
    source: Source,
    *,
    min_count: int = MIN_COUNT,
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank the tags with the lowest mean rating in each genre.

    Only movies in the genre are counted, and a tag needs more than ``min_count`` ratings among them.
    """
    inputs = open_inputs(spark, source)
    tag_movie_totals = compute_exact_tag_movie_totals(
        filter_finite_ratings(inputs.ratings), filter_valid_tags(inputs.tags)
    )
    return tag_stats.get_worst_tags_per_genre(
        tag_movie_totals, movie_genres(inputs.movies), min_count, places
    )


def tagger_rating_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each tag to the user's latest rating of the movie at or before the tag's timestamp.

    Ties within a second resolve to the higher rating. ``rating`` and ``rated_epoch`` are null if there is no match.
    """
    inputs = open_inputs(spark, source)
    return tag_stats.with_rating_as_of(
        filter_valid_tags(inputs.tags), filter_finite_ratings(inputs.ratings)
    )


def ratings_before_and_after_tag(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compare ratings before and after a tag's first use on each movie.

    Each rating counts once per tag, however often the tag was applied. A rating in the same second as the first use
    counts as after.
    """
    inputs = open_inputs(spark, source)
    return tag_stats.compare_ratings_around_first_tag(
        filter_valid_event_times(filter_finite_ratings(inputs.ratings)),
        filter_valid_event_times(filter_valid_tags(inputs.tags)),
        min_count,
    )


def distinctive_tags_per_movie(
    spark: SparkSession, source: Source, *, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each movie's most distinctive tags, ranked by TF-IDF.

    ``score`` is ``tag_uses * log(N / tag_movies)``, where ``N`` is the total number of tagged movies.
    """
    return tag_stats.rank_tags_by_tfidf(
        filter_valid_tags(open_inputs(spark, source).tags), places
    )


def tag_cooccurrence(
    spark: SparkSession, source: Source, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Find the tag pairs that co-occur on more than ``min_count`` movies.

    ``lift`` is the co-occurrence count divided by the count expected if the two tags were independent.
    """
    return tag_stats.find_cooccurring_tags(
        filter_valid_tags(open_inputs(spark, source).tags), min_count
    )
