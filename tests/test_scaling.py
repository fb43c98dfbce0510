"""Tests for the query plan properties that jobs rely on for large tables and skewed keys."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from reeltally.feeds import RATINGS
from reeltally.operators.joins import skew_join
from reeltally.operators.messages import decode
from reeltally.operators.ranking import add_global_row_number, top_n_per_group
from reeltally.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from reeltally.operators.totals import compute_tag_movie_totals
from reeltally.plans.tags.jobs import ratings_before_and_after_tag, tag_rating_stats
from reeltally.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture
def tiny_tasks(spark):
    """Lower Spark's thresholds so that a few thousand rows get the same query plan as billions would."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, thresholds):
        yield


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, tiny_tasks):
    df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = (
        skew_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max(F.col("id") + F.col("count")))
    )
    assert len(joined_df.collect()) == 20_001
    assert "skew=true" in get_query_plan(joined_df)


def test_running_aggregates_span_partitions_of_skewed_group(spark, tiny_tasks):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "hot", "hot", f"key {step % 20}"]), step, rng.randrange(99))
        for step in range(400)
    ]
    expected = []
    for key, step, value in rows:
        preceding = [
            other
            for other_key, other_step, other in rows
            if other_key == key and other_step < step
        ]
        following = [
            other
            for other_key, other_step, other in rows
            if other_key == key and other_step > step
        ]
        expected.append(
            (
                key,
                step,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )

    value = F.col("value")
    aggregates = {
        "total": sum_before(value),
        "most": max_before(value),
        "least": min_after(value),
    }
    running_df = with_running_aggregates(
        create_df(spark, "key string, step int, value int", rows),
        ["key"],
        ["step"],
        **aggregates,
    )
    actual = collect_rows(running_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual if row[0] == "hot"}) > 1


def test_global_row_numbers_are_consecutive_across_partitions(spark, tiny_tasks):
    numbered_df = add_global_row_number(
        spark.range(1_000).select((F.col("id") % 3).alias("value")), ["value"]
    )
    actual = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows(
        [row[:2] for row in actual],
        zip([0] * 334 + [1] * 333 + [2] * 333, itertools.count(1)),
    )
    assert len({partition_id for *_, partition_id in actual}) > 3


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_large_skewed_group_is_partitioned_evenly_without_global_sort(
    spark, tiny_tasks, keys
):
    df = spark.range(0, 60_000, 1, 4).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    running_df = with_running_aggregates(df, keys, ["id"], earlier=sum_before(F.lit(1)))
    expected = (
        F.when(F.isnull("key"), F.floor(F.col("id") / 2)).otherwise(0)
        if keys
        else F.col("id")
    )
    match_counts = collect_rows(
        running_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("earlier") == expected)
        )
    )
    assert (
        sum(count for _, count in match_counts) == 60_000
        and max(count for _, count in match_counts) < 20_000
    )
    assert not re.search(
        "rangepartitioning|SinglePartition|NestedLoop", get_query_plan(running_df)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(
        top_n_per_group(
            spark.range(99).withColumn("key", F.col("id") % 2), ["key"], ["id"], 5
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_tag_rating_pairs_are_counted_without_join_explosion(spark):
    ratings_df = spark.range(2_000_000).select(
        F.lit(1).alias("movie_id"), F.lit(2.5).alias("rating")
    )
    tags_df = spark.range(1_000_000).select(
        F.lit(1).alias("movie_id"), F.lit("hot").alias("tag")
    )
    assert collect_rows(compute_tag_movie_totals(ratings_df, tags_df)) == [
        ("hot", 1, 10**6, 2 * 10**12, 5e12)
    ]


def test_tag_rating_stats_uses_column_pruning_and_predicate_pushdown(spark, odd_data):
    plan = get_query_plan(tag_rating_stats(spark, odd_data.path))
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "movie_id:bigint,rating:double",
        "movie_id:bigint,tag:string",
    }
    assert plan.count("PushedFilters: [IsNotNull") == 2


def test_messages_are_parsed_once_in_jvm_despite_downstream_filters(spark, odd_data):
    ratings_df = decode(Inputs(spark, odd_data.path).topic(RATINGS).read(), RATINGS)
    plan = get_query_plan(
        ratings_df.filter("user_id > 0 AND rating > 1 AND event_epoch > 2")
    )
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_early_outlier_does_not_cause_precision_loss_in_later_ratings(spark, data):
    data.add(
        ratings=[(1, 1, 1e18, 5), *[(1, 1, 3.0, 10)] * 11],
        movie_tags=[(1, 1, "turn", 10)],
    )
    assert collect_rows(ratings_before_and_after_tag(spark, data.path)) == [
        ("turn", 1, 1e18, 11, 3.0)
    ]
