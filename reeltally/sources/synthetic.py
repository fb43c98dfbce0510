"""Synthetic movies, ratings and tags at any scale, for demos and load tests.

Random values are derived from a hash of the seed and the row number, so the data is independent of the
partition count and a retried task writes the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently
from reeltally.feeds import MOVIES, RATINGS, TAGS, Feed
from reeltally.sources.csv_files import write_feed_files

# Genres, tags, ratings and timestamps are sampled uniformly from these values.
GENRE_LISTS = ("Action|Adventure", "Drama", "Comedy", "Sci-Fi", "Romance")
TAG_WORDS = (
    "funny",
    "boring",
    "classic",
    "underrated",
    "overrated",
    "must-see",
    "slow",
    "violent",
    "family",
    "confusing",
)
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
FIRST_EPOCH = 1_600_000_000
LAST_EPOCH = 1_700_000_000

ROWS_PER_FILE = 4_000_000


@dataclass(frozen=True)
class SyntheticData:
    """Generates a synthetic dataset from the given sizes and seed."""

    movie_count: int = 100
    user_count: int = 50
    rating_count: int = 1000
    tag_count: int = 300
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.movie_count, self.user_count) < 1
            or min(self.rating_count, self.tag_count) < 0
        ):
            raise ValueError(
                "There must be a movie and a user, and no count may be negative."
            )

    def movies(self, spark: SparkSession) -> DataFrame:
        movie_id = F.col("id") + 1
        title = F.concat(F.lit("Movie "), movie_id.cast("string"))
        return _generate_table(
            spark,
            MOVIES,
            self.movie_count,
            movie_id,
            title,
            self._one_of("genres", GENRE_LISTS),
        )

    def ratings(self, spark: SparkSession) -> DataFrame:
        return self._events(spark, RATINGS, self.rating_count, RATING_SCALE)

    def tags(self, spark: SparkSession) -> DataFrame:
        return self._events(spark, TAGS, self.tag_count, TAG_WORDS)

    def write(self, spark: SparkSession, output_dir: str) -> dict[Feed, DataFrame]:
        """Write ``movies.csv``, ``ratings.csv`` and ``tags.csv`` directories for publishing and return their rows."""
        tables = {
            MOVIES: self.movies(spark),
            RATINGS: self.ratings(spark),
            TAGS: self.tags(spark),
        }
        return map_concurrently(
            spark, tables, lambda feed: write_feed_files(tables[feed], output_dir, feed)
        )

    def _events(
        self, spark: SparkSession, feed: Feed, count: int, values: Sequence[float | str]
    ) -> DataFrame:
        user_id = self._between(f"{feed.name} user", 1, self.user_count)
        movie_id = self._between(f"{feed.name} movie", 1, self.movie_count)
        event_epoch = self._between(f"{feed.name} time", FIRST_EPOCH, LAST_EPOCH)
        return _generate_table(
            spark,
            feed,
            count,
            user_id,
            movie_id,
            self._one_of(f"{feed.name} value", values),
            event_epoch,
        )

    def _between(self, salt: str, min_value: int, max_value: int) -> Column:
        return min_value + F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(salt), "id"),
            F.lit(max_value - min_value + 1),
        )

    def _one_of(self, salt: str, values: Sequence[float | str]) -> Column:
        return F.get(
            F.lit(list(values)), self._between(salt, 0, len(values) - 1).cast("int")
        )


def _generate_table(
    spark: SparkSession, feed: Feed, count: int, *columns: Column
) -> DataFrame:
    return (
        spark.range(0, count, 1, count // ROWS_PER_FILE + 1)
        .select(*columns)
        .toDF(*feed.columns)
    )
