"""Tests comparing approximate aggregations and samples with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reeltally.operators import sketches
from reeltally.operators.sampling import sample_per_group
from reeltally.plans.estimates import jobs
from tests.support import assert_same_rows, create_df, collect_rows, session_settings


def assert_close_counts(estimated, exact, rel_tol):
    """Assert that rows match, allowing the count in the last column to differ by up to max(1, rel_tol * count)."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in collect_rows(rows)} for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(1, rel_tol * count)
        for key, count in exact.items()
    )


def test_movie_audiences(spark, odd_data):
    exact = odd_data.sql(
        "SELECT movie_id, count(*), count(DISTINCT user_id) FROM user_ratings GROUP BY movie_id"
    )
    assert_close_counts(jobs.approx_movie_audience(spark, odd_data.path), exact, 0.05)


def test_tag_audiences(spark, odd_data):
    exact = odd_data.sql("""
        SELECT tag, count(DISTINCT movie_id), count(DISTINCT user_id)
        FROM (SELECT DISTINCT tag, movie_id FROM usable_tags) JOIN links USING (movie_id) GROUP BY tag
    """)
    assert_close_counts(jobs.approx_tag_audience(spark, odd_data.path), exact, 0.07)


def test_large_audience_estimates_are_independent_of_duplicates_and_order(spark):
    ratings_df = spark.range(0, 60_000, 1, 1).select(
        F.col("id").alias("user_id"), F.length(F.bin("id")).alias("movie_id")
    )
    tags_df = create_df(
        spark,
        "tag string, movie_id bigint",
        [("one", 16), ("two", 16), ("two", 15), ("small", 10)],
    )
    duplicated_df = ratings_df.union(ratings_df).repartition(5)
    assert_same_rows(
        *(
            sketches.estimate_movie_audiences(df).drop("rating_count")
            for df in (ratings_df, duplicated_df)
        )
    )
    assert_same_rows(
        sketches.estimate_tag_audiences(ratings_df, tags_df),
        sketches.estimate_tag_audiences(duplicated_df, tags_df.union(tags_df)),
    )
    exact = [("one", 1, 60_000 - 2**15), ("two", 2, 60_000 - 2**14), ("small", 1, 2**9)]
    assert_close_counts(
        sketches.estimate_tag_audiences(ratings_df, tags_df), exact, 0.05
    )


def test_monthly_active_users(spark, odd_data):
    exact = odd_data.sql("""
        WITH events AS (
            SELECT user_id, DATE '1970-01-01' + CAST(event_epoch // 86400 AS INTEGER) AS event_day
            FROM (SELECT user_id, event_epoch FROM ratings UNION ALL SELECT user_id, event_epoch FROM movie_tags)
            WHERE user_id IS NOT NULL AND event_epoch BETWEEN 1 AND 4102444799
        )
        SELECT days.event_day, count(*) FILTER (events.event_day = days.event_day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_day FROM events) days
        JOIN events ON events.event_day BETWEEN days.event_day - 29 AND days.event_day
        GROUP BY days.event_day
    """)
    assert_close_counts(
        jobs.approx_monthly_active_users(spark, odd_data.path), exact, 0.05
    )


def test_arrival_delay_quantiles_are_within_rank_error(spark, odd_data):
    delays_by_day = dict(odd_data.sql("""
            SELECT CAST(timezone('UTC', msg_time) AS DATE), list_sort(list(epoch_us(msg_time) // 1000000 - event_epoch))
            FROM dated_decoded_ratings GROUP BY 1
        """))
    actual = collect_rows(jobs.approx_arrival_delay(spark, odd_data.path))
    assert {day: count for day, count, *_ in actual} == {
        day: len(delays) for day, delays in delays_by_day.items()
    }
    for day, count, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            ranks = [
                rank
                for rank, delay in enumerate(delays_by_day[day], 1)
                if delay == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_frequent_tags_are_exactly_those_meeting_min_support(spark, odd_data):
    exact = odd_data.sql("""
        SELECT tag, count(*) FROM usable_tags GROUP BY tag
        HAVING count(*) >= 0.0045 * (SELECT count(*) FROM usable_tags)
    """)
    assert_same_rows(jobs.approx_frequent_tags(spark, odd_data.path), exact)


@pytest.mark.parametrize("folder", ["odd_data", "sample_data"])
def test_similar_movies_approximate_exact_top_k(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = defaultdict(dict)
    for movie, neighbour, similarity in data.sql("""
        WITH tagged AS (
            SELECT movie_id, tag, count(*) OVER (PARTITION BY movie_id) AS size
            FROM usable_tags GROUP BY movie_id, tag QUALIFY size >= 3
        )
        SELECT a.movie_id, b.movie_id, count(*) / (a.size + b.size - count(*))
        FROM tagged a JOIN tagged b ON a.tag = b.tag AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.size, b.size
    """):
        exact[movie][neighbour] = similarity
    actual = collect_rows(jobs.approx_similar_movies_by_tags(spark, data.path))
    assert (
        len({row[:2] for row in actual}) == len(actual)
        and max(Counter(row[0] for row in actual).values()) == 5
    )
    assert all(
        math.isclose(similarity, exact[movie][neighbour])
        for movie, neighbour, similarity in actual
    )
    exact_top_k_sum = sum(
        sum(sorted(similarities.values())[-5:]) for similarities in exact.values()
    )
    assert sum(row[2] for row in actual) >= 0.8 * exact_top_k_sum


def test_similar_movies_are_independent_of_partitioning(spark, odd_data):
    results = []
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for num_partitions in ("2", "24"):
        with session_settings(
            spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": num_partitions}
        ):
            results.append(
                collect_rows(jobs.approx_similar_movies_by_tags(spark, odd_data.path))
            )
    assert_same_rows(*results)


def test_samples_up_to_twenty_ratings_per_movie(spark, odd_data):
    ratings = odd_data.sql("SELECT * FROM finite_ratings")
    sample = collect_rows(jobs.sample_ratings_per_movie(spark, odd_data.path))
    assert not Counter(sample) - Counter(ratings)
    rating_counts = Counter(row[1] for row in ratings)
    assert Counter(row[1] for row in sample) == {
        movie: min(count, 20) for movie, count in rating_counts.items()
    }


def test_sampling_is_unbiased_for_duplicates_and_deterministic_per_seed(spark):
    # Each of the 400 groups has 30 duplicate rows with value 0 and 30 distinct rows.
    value_col = F.greatest(F.col("id") % 60 - 29, F.lit(0))
    df = spark.range(400 * 60).select(
        F.floor(F.col("id") / 60).alias("group"), value_col.alias("value")
    )
    sample = collect_rows(sample_per_group(df, ["group"], 10, seed=1))
    assert sum(value == 0 for _, value in sample) / len(sample) == pytest.approx(
        0.5, abs=0.03
    )
    assert_same_rows(sample_per_group(df.repartition(3), ["group"], 10, seed=1), sample)
    assert sorted(collect_rows(sample_per_group(df, ["group"], 10, seed=2))) != sorted(
        sample
    )
