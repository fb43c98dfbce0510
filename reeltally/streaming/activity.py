"""Streaming jobs that correlate each user's events by event time.

The cost of a micro-batch scales with the data it affects, regardless of how late its events arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.feeds import RATINGS, TAGS
from reeltally.functions.epochs import SECONDS_PER_DAY, period_number
from reeltally.operators.joins import skew_join, union_by_name
from reeltally.operators.messages import POSITION_COLUMNS, decode
from reeltally.operators.selection import filter_valid_event_times, drop_null_users
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.tables import AppendTable, BucketedTotalsTable
from reeltally.streaming.consumer import Consumer

USER_BUCKETS = 1024


class TagRatingMatcher(Consumer):
    """Appends each tag and rating pair that shares a user and movie and is at most ``within`` seconds apart.

    Uses a stream-stream join with state keyed by user, movie and period. Each batch reads state only for its own keys.
    """

    def __init__(self, spark: SparkSession, folder: str, within: int = 3600) -> None:
        super().__init__(spark, folder)
        self.within = within
        self.matches = AppendTable(
            spark,
            f"{folder}/matches",
            "tag_partition int, tag_offset bigint, rating_partition int, rating_offset bigint, "
            "user_id bigint, movie_id bigint, tag string, rating double, lag_seconds bigint",
        )

    def prepare(self, tag_records: DataFrame, rating_records: DataFrame) -> DataFrame:
        """Join on periods of twice the tolerance, so each tag's match window overlaps exactly two periods."""
        epoch = F.col("event_epoch")
        first_period = period_number(epoch - self.within, 2 * self.within)
        tags = filter_valid_event_times(
            drop_null_users(decode(tag_records, TAGS, keep=POSITION_COLUMNS))
        ).select(
            F.col("msg_partition").alias("tag_partition"),
            F.col("msg_offset").alias("tag_offset"),
            "user_id",
            "movie_id",
            "tag",
            epoch.alias("tag_epoch"),
            F.explode(F.array(first_period, first_period + 1)).alias("period"),
        )
        ratings = (
            filter_valid_event_times(
                drop_null_users(decode(rating_records, RATINGS, keep=POSITION_COLUMNS))
            )
            .withColumnsRenamed(
                {"msg_partition": "rating_partition", "msg_offset": "rating_offset"}
            )
            .withColumn("period", period_number(epoch, 2 * self.within))
        )
        pairs = tags.join(ratings, ["user_id", "movie_id", "period"])
        return pairs.withColumn("lag_seconds", F.col("tag_epoch") - epoch).filter(
            F.abs("lag_seconds") <= self.within
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.matches.commit(batch_df, version)

    def result(self) -> DataFrame:
        return self.matches.read()


class UserSessions(Consumer):
    """Sessionizes each user's ratings. Consecutive ratings at most ``gap`` seconds apart share a session.

    Time is divided into slots of ``gap`` seconds. Ratings in the same slot always share a session, so they are
    pre-aggregated, which limits even the most active user to one interval per slot. Each batch merges its slots into
    its users' stored sessions, then recounts and rewrites only the sessions that changed.

    Both tables are bucketed by day and user. A session is stored once for each day it spans with a ``weight`` of 1,
    and retracted with a ``weight`` of -1.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 1800) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        session_keys = "user_id bigint, start_epoch bigint, end_epoch bigint, rating_count bigint, movie_count bigint"
        slot_keys = "user_id bigint, slot bigint, movie_id bigint"
        self.slots = BucketedTotalsTable(
            spark, f"{folder}/slots", slot_keys, "rating_count bigint"
        )
        self.sessions = BucketedTotalsTable(
            spark, f"{folder}/sessions", session_keys, "weight bigint"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        epoch = F.col("event_epoch")
        return filter_valid_event_times(
            drop_null_users(decode(records, RATINGS))
        ).select(
            "user_id",
            period_number(epoch, self.gap).alias("slot"),
            "movie_id",
            epoch.alias("start_epoch"),
            epoch.alias("end_epoch"),
            F.lit(1).alias("rating_count"),
        )

    @scratch_scope()
    def apply(self, batch_df: DataFrame, version: int) -> None:
        new_slots = materialize(
            batch_df.groupBy("user_id", "slot", "movie_id").agg(*_session_aggregates())
        )
        self.slots.commit(
            new_slots.withColumn("part", _bucket_id(F.col("start_epoch"))), version
        )
        candidates = self.sessions.read_parts(
            _explode_to_buckets(new_slots, self.gap), before=version
        )
        stored = (
            candidates.join(
                new_slots.select("user_id").distinct(), "user_id", "left_semi"
            )
            .drop("part")
            .distinct()
        )
        intervals = union_by_name(
            stored, new_slots.groupBy("user_id", "slot").agg(*_session_aggregates())
        )
        affected_intervals = materialize(self._in_changed_sessions(intervals))
        slots = self.slots.read_parts(_explode_to_buckets(affected_intervals))
        merged = self._count_movies(
            affected_intervals.groupBy("user_id", "session").agg(
                *_session_aggregates()
            ),
            slots,
        )
        retractions = affected_intervals.filter(F.col("slot").isNull()).withColumn(
            "weight", F.lit(-1)
        )
        self.sessions.commit(
            _explode_to_buckets(
                union_by_name(merged.withColumn("weight", F.lit(1)), retractions)
            ),
            version,
        )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .filter(F.col("part") == _bucket_id(F.col("start_epoch")))
            .drop("part", "weight")
        )

    def _in_changed_sessions(self, intervals: DataFrame) -> DataFrame:
        """Assign a ``session`` ID to new slots and stored sessions, keeping only sessions that contain a new slot."""
        user_window = Window.partitionBy("user_id").orderBy("start_epoch", "end_epoch")
        previous_max_end = F.max("end_epoch").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "follows_pause", F.col("start_epoch") - previous_max_end > self.gap
            )
            .withColumn("session", F.count_if("follows_pause").over(user_window))
            .withColumn(
                "new_slots",
                F.count("slot").over(Window.partitionBy("user_id", "session")),
            )
            .filter(F.col("new_slots") > 0)
        )

    def _count_movies(self, sessions: DataFrame, stored_slots: DataFrame) -> DataFrame:
        session_columns = ["user_id", "start_epoch", "end_epoch", "rating_count"]
        slots = F.sequence(
            period_number(F.col("start_epoch"), self.gap),
            period_number(F.col("end_epoch"), self.gap),
        )
        session_slots = sessions.select(
            *session_columns, F.explode(slots).alias("slot")
        )
        rated_movies = skew_join(
            stored_slots.select("user_id", "slot", "movie_id"),
            session_slots,
            ["user_id", "slot"],
        )
        return rated_movies.groupBy(*session_columns).agg(
            F.count_distinct("movie_id").alias("movie_count")
        )


def _bucket_id(epoch: Column) -> Column:
    return period_number(epoch, SECONDS_PER_DAY) * USER_BUCKETS + F.pmod(
        F.xxhash64("user_id"), F.lit(USER_BUCKETS)
    )


def _explode_to_buckets(intervals: DataFrame, margin: int = 0) -> DataFrame:
    """Return one row per daily bucket that each interval overlaps, after padding both ends by ``margin`` seconds."""
    first = _bucket_id(F.col("start_epoch") - margin)
    last = _bucket_id(F.col("end_epoch") + margin)
    return intervals.withColumn(
        "part", F.explode(F.sequence(first, last, F.lit(USER_BUCKETS).cast("bigint")))
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("start_epoch").alias("start_epoch"),
        F.max("end_epoch").alias("end_epoch"),
        F.sum("rating_count").alias("rating_count"),
    ]
