"""Streaming jobs that incrementally maintain rating statistics and top-N rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.feeds import RATINGS, TAGS
from reeltally.functions.epochs import utc_day
from reeltally.operators.catalog import movie_genres
from reeltally.operators.joins import skew_join, union_by_name
from reeltally.operators.messages import decode
from reeltally.operators.ranking import DEFAULT_TOP_N, top_n, top_n_per_group
from reeltally.operators.reports import top_movie_order, worst_tag_order
from reeltally.operators.selection import (
    filter_valid_event_times,
    filter_finite_ratings,
)
from reeltally.operators.totals import (
    MIN_COUNT,
    aggregate_ratings,
    sum_columns,
    filter_by_rating_count,
    with_mean,
)
from reeltally.sources.tables import UpsertTable
from reeltally.streaming.consumer import Consumer
from reeltally.streaming.tag_ledger import TagTotalsStore, union_as_events

UNKNOWN_GENRE = "(unknown)"

_TOTALS_SCHEMA = "rating_count bigint, rating_sum double"
_MEAN_SCHEMA = "rating_count bigint, avg_rating double"


def _decode_ratings_with_day(records: DataFrame) -> DataFrame:
    ratings = filter_valid_event_times(filter_finite_ratings(decode(records, RATINGS)))
    return ratings.select(
        "movie_id", "rating", utc_day(F.col("event_epoch")).alias("event_day")
    )


def _with_rank(
    stats: DataFrame, ranking_table: UpsertTable, join_key: str, rank_col: str
) -> DataFrame:
    return stats.join(
        F.broadcast(
            ranking_table.read().select(join_key, F.col("place").alias(rank_col))
        ),
        join_key,
        "left",
    )


class TopRatedMovies(Consumer):
    """Maintains rating totals per movie and saves the top-rated movies after each batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_count: int = MIN_COUNT,
        places: int = DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, folder)
        self.min_count = min_count
        self.places = places
        self.totals = UpsertTable(
            spark,
            f"{folder}/movie_totals",
            f"movie_id bigint, {_TOTALS_SCHEMA}",
            ["movie_id"],
        )
        self.podium = UpsertTable(
            spark,
            f"{folder}/top_movies",
            f"place int, movie_id bigint, {_MEAN_SCHEMA}",
            ["place"],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return aggregate_ratings(decode(records, RATINGS), "movie_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        self.totals.commit(batch, version)
        self.podium.commit(
            top_n(self._stats(), top_movie_order(), self.places), version
        )

    def result(self) -> DataFrame:
        return _with_rank(self._stats(), self.podium, "movie_id", "top_place")

    def _stats(self) -> DataFrame:
        return with_mean(filter_by_rating_count(self.totals.read(), self.min_count))


class WorstRatedTags(Consumer):
    """Maintains per-tag totals from the rating and tag streams and saves the lowest-rated tags after each batch.

    The lowest-rated tags in each bucket are also saved, so a batch only re-aggregates the buckets it updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_count: int = MIN_COUNT,
        places: int = DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, folder)
        self.min_count = min_count
        self.places = places
        self.ledger = TagTotalsStore(spark, folder)
        candidate_schema = f"part bigint, tag string, {_MEAN_SCHEMA}, exact_mean double"
        self.contenders = UpsertTable(
            spark, f"{folder}/contenders", candidate_schema, ["part"]
        )
        self.podium = UpsertTable(
            spark,
            f"{folder}/worst_tags",
            f"place int, tag string, {_MEAN_SCHEMA}",
            ["place"],
        )

    def prepare(self, rating_records: DataFrame, tag_records: DataFrame) -> DataFrame:
        return union_as_events(
            decode(rating_records, RATINGS), decode(tag_records, TAGS)
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        updated_stats = self._stats(
            self.ledger.tag_totals.read_parts(self.ledger.add(batch, version))
        )
        self.contenders.commit(
            top_n_per_group(updated_stats, ["part"], worst_tag_order(), self.places),
            version,
        )
        self.podium.commit(
            top_n(self.contenders.read(), worst_tag_order(), self.places), version
        )

    def result(self) -> DataFrame:
        stats = self._stats(self.ledger.tag_totals.read()).drop("part", "exact_mean")
        return _with_rank(stats, self.podium, "tag", "worst_place")

    def _stats(self, totals: DataFrame) -> DataFrame:
        return with_mean(filter_by_rating_count(totals, self.min_count))


class TrendingMovies(Consumer):
    """Maintains the most-rated movies for each window of ``days`` days, sliding by one day.

    Counts never decrease, so a window's ranking can be recomputed from its previous top N and the movies updated
    in the batch. Updating an old window for a late-arriving rating requires no additional reads.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = 7,
        places: int = DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, folder)
        self.days = days
        self.places = places
        schema = f"window_start date, place int, movie_id bigint, {_TOTALS_SCHEMA}"
        self.lists = UpsertTable(spark, f"{folder}/trending", schema, ["window_start"])

    def prepare(self, records: DataFrame) -> DataFrame:
        """Aggregate ``days`` consecutive windows per state row, so each rating updates at most two rows."""
        day = F.unix_date("event_day")
        blocks = F.sequence(
            F.floor((day - self.days + 1) / self.days), F.floor(day / self.days)
        )

        def aggregate_window(offset: int) -> Column:
            start = (F.col("block") * self.days + offset).cast("int")
            rating = F.when(day.between(start, start + self.days - 1), F.col("rating"))
            agg_exprs = F.count(rating).alias("rating_count"), F.sum(rating).alias(
                "rating_sum"
            )
            return F.struct(
                F.date_from_unix_date(start).alias("window_start"), *agg_exprs
            )

        return (
            _decode_ratings_with_day(records)
            .withColumn("block", F.explode(blocks))
            .groupBy("block", "movie_id")
            .agg(F.array(*map(aggregate_window, range(self.days))).alias("windows"))
            .select("movie_id", F.inline("windows"))
            .filter(F.col("rating_count") > 0)
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        previous_rankings = self.lists.read(before=version)
        candidates = (
            union_by_name(
                self._leaders(batch).withColumn("changed", F.lit(True)),
                previous_rankings,
            )
            .withColumn(
                "changed", F.max("changed").over(Window.partitionBy("window_start"))
            )
            .filter("changed")
        )
        latest_totals = top_n_per_group(
            candidates, ["window_start", "movie_id"], [F.desc("rating_count")], 1
        )
        self.lists.commit(self._leaders(latest_totals), version)

    def result(self) -> DataFrame:
        return with_mean(self.lists.read())

    def _leaders(self, totals: DataFrame) -> DataFrame:
        return top_n_per_group(
            totals, ["window_start"], [F.desc("rating_count"), "movie_id"], self.places
        )


class DailyGenreRatings(Consumer):
    """Maintains totals by day and genre. Each batch is pre-aggregated by day and movie before the catalog join."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self.genres = movie_genres(movies)
        schema = f"event_day date, genre string, {_TOTALS_SCHEMA}"
        self.days = UpsertTable(
            spark, f"{folder}/genre_days", schema, ["event_day", "genre"]
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return _decode_ratings_with_day(records)

    def apply(self, batch: DataFrame, version: int) -> None:
        batch_totals = skew_join(
            aggregate_ratings(batch, "event_day", "movie_id"),
            self.genres,
            "movie_id",
            "left",
        )
        updated_totals = (
            union_by_name(
                self.days.read(before=version),
                batch_totals.fillna(UNKNOWN_GENRE, "genre"),
            )
            .groupBy(*self.days.keys)
            .agg(
                *sum_columns("rating_count", "rating_sum"),
                F.count("movie_id").alias("arrived_movies"),
            )
            .filter(F.col("arrived_movies") > 0)
        )
        self.days.commit(updated_totals, version)

    def result(self) -> DataFrame:
        return with_mean(self.days.read())
