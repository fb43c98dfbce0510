"""Tag statistics. All functions expect valid tags and finite ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import round_score
from reeltally.functions.text import normalize_tag
from reeltally.operators.joins import skew_join, union_by_name
from reeltally.operators.overlap import count_cooccurrences
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.reports import worst_tag_order
from reeltally.operators.running import (
    max_before,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from reeltally.operators.totals import (
    count_tag_uses,
    aggregate_ratings,
    roll_up,
    sum_columns,
    filter_by_rating_count,
    with_mean,
)
from reeltally.sources.scratch import materialize


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Return distinct (movie, tag) rows after normalizing case and whitespace and dropping blank tags."""
    return (
        tags.select("movie_id", normalize_tag(F.col("tag")).alias("tag"))
        .filter(F.col("tag") != "")
        .distinct()
    )


def get_worst_tags_per_genre(
    tag_movie_totals: DataFrame, genres: DataFrame, min_count: int, top_n: int
) -> DataFrame:
    """Return each genre's lowest-rated tags among those with more than ``min_count`` tag-rating pairs.

    Expects exact totals per (tag, movie).
    """
    totals = roll_up(skew_join(tag_movie_totals, genres, "movie_id"), "genre", "tag")
    ranked = top_n_per_group(
        with_mean(filter_by_rating_count(totals, min_count)),
        ["genre"],
        worst_tag_order(),
        top_n,
    )
    return ranked.select("genre", "place", "tag", "rating_count", "avg_rating")


def with_rating_as_of(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """As-of join each tag to its user's latest rating of the movie, adding ``rating`` and ``rated_epoch``.

    Tags and ratings are unioned into one timeline and the latest rating is forward-filled. This avoids comparing
    each tag with every rating for the same user and movie.
    """
    join_keys = ["user_id", "movie_id"]
    tagged_keys = tags.select(*join_keys).dropna().distinct()
    matched_ratings = skew_join(
        ratings.dropna(subset=["user_id", "event_epoch"]),
        tagged_keys,
        join_keys,
        "left_semi",
    )
    max_ratings = matched_ratings.groupBy(*join_keys, "event_epoch").agg(
        F.max("rating").alias("rating")
    )
    timeline = union_by_name(
        max_ratings.withColumn("is_tag", F.lit(False)),
        tags.withColumn("is_tag", F.lit(True)),
    )
    rating_struct = F.when(
        ~F.col("is_tag"), F.struct(F.col("event_epoch").alias("rated_epoch"), "rating")
    )
    filled = with_running_aggregates(
        timeline,
        join_keys,
        ["event_epoch", "is_tag"],
        last_given=max_before(rating_struct),
    )
    return filled.filter("is_tag").select(
        *tags.columns, "last_given.rating", "last_given.rated_epoch"
    )


def compare_ratings_around_first_tag(
    ratings: DataFrame, tags: DataFrame, min_count: int
) -> DataFrame:
    """For each tag, compare timestamped ratings before its first use on each movie with those at or after it.

    Ratings of tagged movies are aggregated per second, then running totals are read on both sides of each first use.
    """
    first_uses = materialize(
        tags.groupBy("tag", "movie_id").agg(F.min("event_epoch").alias("event_epoch"))
    )
    matched_ratings = skew_join(
        ratings,
        materialize(first_uses.select("movie_id").distinct()),
        "movie_id",
        "left_semi",
    )
    timeline = union_by_name(
        first_uses, aggregate_ratings(matched_ratings, "movie_id", "event_epoch")
    )
    running_aggs = {
        f"{period}_{metric}": running_sum(F.col(f"rating_{metric}"))
        for period, running_sum in (("before", sum_before), ("after", sum_after))
        for metric in ("count", "sum")
    }
    events = timeline.withColumn("is_rating", F.isnull("tag"))
    first_use_totals = with_running_aggregates(
        events, ["movie_id"], ["event_epoch", "is_rating"], **running_aggs
    ).filter(~F.col("is_rating"))
    totals = first_use_totals.groupBy("tag").agg(*sum_columns(*running_aggs))
    return totals.filter(
        F.col("before_count") + F.col("after_count") > max(min_count, 0)
    ).select(
        "tag",
        "before_count",
        F.try_divide("before_sum", "before_count").alias("before_avg"),
        "after_count",
        F.try_divide("after_sum", "after_count").alias("after_avg"),
    )


def rank_tags_by_tfidf(tags: DataFrame, top_n: int) -> DataFrame:
    """Return each movie's top tags by TF-IDF: uses on the movie * log(all tagged movies / movies with the tag)."""
    tag_uses = materialize(count_tag_uses(tags))
    doc_frequencies = tag_uses.groupBy("tag").agg(F.count("*").alias("tag_movies"))
    score = F.col("tag_uses") * F.log(_movie_count(tag_uses) / F.col("tag_movies"))
    scored = skew_join(tag_uses, doc_frequencies, "tag").withColumn("score", score)
    ranked = top_n_per_group(
        scored, ["movie_id"], [round_score("score").desc(), "tag"], top_n
    )
    return ranked.select("movie_id", "place", "tag", "tag_uses", "tag_movies", "score")


def find_cooccurring_tags(tags: DataFrame, min_count: int) -> DataFrame:
    """Return tag pairs that co-occur on more than ``min_count`` movies, with their ``lift``."""
    movie_tags = materialize(tags.select("tag", "movie_id").distinct())
    lift = (
        F.col("common").cast("double")
        * _movie_count(movie_tags)
        / (F.col("a.size").cast("double") * F.col("b.size"))
    )
    return count_cooccurrences(movie_tags, "tag", "movie_id", min_count + 1).select(
        F.col("a.item").alias("tag_a"),
        F.col("b.item").alias("tag_b"),
        F.col("common").alias("common_movies"),
        F.col("a.size").alias("movies_a"),
        F.col("b.size").alias("movies_b"),
        lift.alias("lift"),
    )


def _movie_count(df: DataFrame) -> Column:
    return df.agg(F.count_distinct("movie_id")).scalar()
