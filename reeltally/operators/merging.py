"""Change detection for merging incoming rows into a table.

The incoming rows are materialized first, so that Spark knows their size. If they are small enough it broadcasts
them, and the target table is filtered without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import skew_join
from reeltally.sources.scratch import materialize

RATING_KEY = ("user_id", "movie_id")


def _precedence() -> Column:
    return F.struct("event_epoch", "rating")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Null timestamps sort oldest, and ties go to the higher rating."""
    latest = ratings.groupBy(*RATING_KEY).agg(F.max(_precedence()).alias("vote"))
    return latest.select(*RATING_KEY, "vote.rating", "vote.event_epoch")


def get_rating_changes(current: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ratings to upsert, each with its ``outcome``: those that are new or supersede a ``current`` one.

    A rating marked 'inserted' keeps that outcome, whether its updates arrive in one batch or in several.
    """
    incoming = materialize(get_latest_ratings(ratings))
    matched = current.join(incoming, list(RATING_KEY), "left_semi").select(
        *RATING_KEY,
        _precedence().alias("held"),
        (F.col("outcome") != "inserted").alias("was_stored"),
    )
    return (
        incoming.join(matched, list(RATING_KEY), "left")
        .filter(F.col("held").isNull() | (_precedence() > F.col("held")))
        .select(
            *incoming.columns,
            F.when(F.col("was_stored"), "updated")
            .otherwise("inserted")
            .alias("outcome"),
        )
    )


def find_new_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the distinct ``source`` rows that are not in ``target``, using null-safe equality."""
    incoming = materialize(source.distinct())
    matched = skew_join(target, incoming, incoming.columns, "left_semi").distinct()
    return skew_join(incoming, matched, incoming.columns, "left_anti")
