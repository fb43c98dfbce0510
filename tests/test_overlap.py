"""Test co-occurrence counts against brute force, using blocks small enough to exercise every code path."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reeltally.operators.overlap import (
    count_cooccurrences,
    find_similar_movies,
    build_block_pairs,
)
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(scope="module")
def audiences():
    """Return the raters of each movie. Every user rates movie 0, and users 0 to 3 rate most movies."""
    rng = random.Random(0)
    others = {
        movie: {*rng.sample(range(4), 3), *rng.sample(range(120), movie % 9)}
        for movie in range(1, 60)
    }
    return {0: set(range(120)), **others}


def collect_cooccurrences(spark, users_by_movie, min_common, **options):
    rows = [(movie, user) for movie, users in users_by_movie.items() for user in users]
    pairs_df = count_cooccurrences(
        create_df(spark, "movie bigint, user bigint", rows),
        "movie",
        "user",
        min_common,
        **options,
    )
    return collect_rows(pairs_df.select("a.item", "b.item", "common"))


def brute_force_pairs(users_by_movie, min_common):
    pairs = (
        (a, b, len(users_by_movie[a] & users_by_movie[b]))
        for a, b in itertools.combinations(sorted(users_by_movie), 2)
    )
    return [pair for pair in pairs if pair[2] >= min_common]


@pytest.mark.parametrize(
    ("min_common", "items_per_block"), [(1, 8), (3, 8), (5, 2), (3, 10**6)]
)
def test_cooccurrence_counts_match_brute_force(
    spark, audiences, min_common, items_per_block
):
    actual = collect_cooccurrences(
        spark, audiences, min_common, items_per_block=items_per_block
    )
    assert_same_rows(actual, brute_force_pairs(audiences, min_common))


def test_nearest_neighbours_match_brute_force(spark, audiences):
    candidates = defaultdict(list)
    for a, b, common in brute_force_pairs(audiences, 3):
        similarity = round(common / math.sqrt(len(audiences[a]) * len(audiences[b])), 9)
        candidates[a].append((-similarity, b, common))
        candidates[b].append((-similarity, a, common))
    expected = [
        (movie, *other[1:])
        for movie, others in candidates.items()
        for other in sorted(others)[:2]
    ]
    rows = [(movie, user) for movie, users in audiences.items() for user in users]
    actual_df = find_similar_movies(
        create_df(spark, "movie_id bigint, user_id bigint", rows), places=2
    )
    assert_same_rows(
        actual_df.select("movie_id", "similar_id", "common_users"), expected
    )


def test_block_pairs_of_hot_keys_are_spread_across_partitions(spark):
    members_df = spark.range(5_000).select(
        (F.col("id") % 5).alias("holder"), F.col("id").alias("member")
    )
    block_pairs_df = build_block_pairs(
        members_df, members_df.groupBy("holder").count(), items_per_block=50, tasks=8
    )
    pair_counts = defaultdict(Counter)
    sizes_df = block_pairs_df.select(
        "holder", F.spark_partition_id(), F.size("left") * F.size("right")
    )
    for key, partition_id, num_pairs in collect_rows(sizes_df):
        pair_counts[key][partition_id] += num_pairs
    assert len(pair_counts) == 5 and all(
        max(counts.values()) < counts.total() / 4 for counts in pair_counts.values()
    )
