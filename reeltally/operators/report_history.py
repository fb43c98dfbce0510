"""Movie and tag rankings as of the end of each day.

The ``day`` column is an index into the reporting days. Rows are pre-aggregated by day, so the window partition for
any movie or tag is bounded by the number of days. Cumulative totals are then forward-filled between changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.joins import union_by_name
from reeltally.operators.ranking import top_n_per_group
from reeltally.operators.reports import (
    top_movie_order,
    top_title_order,
    worst_tag_order,
)
from reeltally.operators.totals import (
    compute_pair_totals,
    aggregate_ratings,
    roll_up,
    filter_by_rating_count,
    with_exact_sum,
    with_mean,
)
from reeltally.sources.scratch import materialize


def get_daily_top_titles(
    ratings: DataFrame, movies: DataFrame, last_day: int, min_count: int, n: int
) -> DataFrame:
    """Return the top ``n`` movies for each ``day``, using only the ratings and titles sent by that day."""
    totals = _compute_cumulative_totals(
        aggregate_ratings(ratings, "movie_id", "day"), "movie_id", last_day, min_count
    )
    # Small enough to broadcast: at most ``n`` rows per day.
    top_movies = materialize(
        top_n_per_group(with_mean(totals), ["day"], top_movie_order(), n).drop("place")
    )
    catalog = movies.select("movie_id", "title", F.col("day").alias("listed_day"))
    matched = catalog.join(F.broadcast(top_movies), "movie_id").filter(
        F.col("listed_day") <= F.col("day")
    )
    unmatched = top_movies.join(
        matched.select("day", "movie_id").distinct(), ["day", "movie_id"], "left_anti"
    )
    return top_n_per_group(
        union_by_name(matched, unmatched), ["day"], top_title_order(), n
    )


def get_daily_worst_tags(
    ratings: DataFrame, tags: DataFrame, last_day: int, min_count: int, n: int
) -> DataFrame:
    """Return the ``n`` lowest-rated tags for each ``day``. A tag-rating pair counts once both have been sent."""
    tag_counts = tags.groupBy("tag", "movie_id", F.col("day").alias("tag_day")).agg(
        F.count("*").alias("tag_uses")
    )
    pair_totals = compute_pair_totals(
        tag_counts, with_exact_sum(aggregate_ratings(ratings, "movie_id", "day"))
    )
    daily_deltas = roll_up(
        pair_totals, "tag", F.greatest("day", "tag_day").alias("day")
    )
    return top_n_per_group(
        with_mean(_compute_cumulative_totals(daily_deltas, "tag", last_day, min_count)),
        ["day"],
        worst_tag_order(),
        n,
    )


def _compute_cumulative_totals(
    daily_deltas: DataFrame, key: str, last_day: int, min_count: int
) -> DataFrame:
    """Return each key's forward-filled cumulative totals for every day it has more than ``min_count`` ratings."""
    window = Window.partitionBy(key).orderBy("day")
    running_sums = {
        name: F.sum(name).over(window)
        for name in daily_deltas.columns
        if name not in (key, "day")
    }
    totals = daily_deltas.withColumns(
        {**running_sums, "next_change": F.lead("day", 1, last_day + 1).over(window)}
    )
    return filter_by_rating_count(totals, min_count).withColumn(
        "day", F.explode(F.sequence("day", F.col("next_change") - 1))
    )
