"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.epochs import utc_day
from reeltally.operators.joins import skew_join
from reeltally.sources.scratch import ScratchTable

# HyperLogLog sketches are nearly exact up to a few hundred users. Beyond that, a sketch with 2**12 registers has
# about 1.6% relative error and takes 4 KB. There are few daily sketches, so they use 2**14 registers for 0.8% error.
AUDIENCE_HLL_LG_K = 12
DAILY_HLL_LG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def _build_audience_sketches(ratings: DataFrame) -> DataFrame:
    user_sketch = F.hll_sketch_agg("user_id", AUDIENCE_HLL_LG_K)
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"), user_sketch.alias("users")
    )


def _approx_users(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on update order. A self-union makes it depend only on the set of users.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("approx_users")


def estimate_movie_audiences(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact rating count and approximate distinct user count."""
    return _build_audience_sketches(ratings).select(
        "movie_id", "rating_count", _approx_users(F.col("users"))
    )


def estimate_tag_audiences(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each tag's exact count of rated movies and approximate count of distinct users who rated any of them."""
    return (
        skew_join(
            tags.select("tag", "movie_id").distinct(),
            _build_audience_sketches(ratings),
            "movie_id",
        )
        .groupBy("tag")
        .agg(F.count("*").alias("movie_count"), _approx_users(F.hll_union_agg("users")))
    )


def estimate_active_users(events: DataFrame, window_days: int) -> DataFrame:
    """Return each day's event count and approximate distinct users over the ``window_days`` ending on that day.

    Expects valid event times. Days without events are omitted.
    """
    daily_sketches = events.groupBy(utc_day(F.col("event_epoch")).alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", DAILY_HLL_LG_K).alias("users"),
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("event_day"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("events"))).alias("event_count"),
            _approx_users(F.hll_union_agg("users")),
        )
        .filter(F.col("event_count").isNotNull())
    )


def estimate_arrival_delays(records: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay in seconds from ``event_epoch`` to ``msg_time``, per send date."""
    sent_epoch = F.unix_seconds("msg_time")
    quantiles = F.percentile_approx(
        sent_epoch - F.col("event_epoch"),
        list(DELAY_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    daily_stats = records.groupBy(utc_day(sent_epoch).alias("sent_day")).agg(
        F.count("*").alias("record_count"), quantiles.alias("quantiles")
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return daily_stats.select("sent_day", "record_count", *quantile_cols)


def find_frequent_tags(tags: DataFrame, min_support: float) -> DataFrame:
    """Find tags with a relative frequency of at least ``min_support``, without shuffling all distinct tags.

    A Misra-Gries summary yields at most ``1 / min_support`` candidates with no false negatives. A second scan
    counts only those candidates to remove false positives.
    """
    summary = tags.stat.freqItems(["tag"], min_support)
    candidates = summary.select(F.explode("tag_freqItems").alias("candidate"))
    joined = tags.join(
        F.broadcast(candidates), F.col("tag") == F.col("candidate"), "left"
    )
    counts = ScratchTable(joined.groupBy("candidate").count(), uses=F.sum("count"))
    is_frequent = F.col("candidate").isNotNull() & (
        F.col("count") / F.lit(counts.metrics["uses"]) >= min_support
    )
    return counts.rows.filter(is_frequent).toDF("tag", "approx_uses")
