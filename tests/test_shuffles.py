"""Test that expensive operators limit their shuffle size and that partitioning does not change their results."""

import pytest
from pyspark.sql import functions as F

from reeltally.feeds import TAGS
from reeltally.models.offsets import BiasModel
from reeltally.models.recommender import recommend
from reeltally.models.themes import fit_theme_mixtures
from reeltally.operators.movie_stats import aggregate_by_genre_and_year
from reeltally.operators.tag_similarity import find_similar_by_tags
from reeltally.operators.user_stats import (
    build_activity_profiles,
    count_user_movies_per_genre,
)
from reeltally.sources import filesystem
from reeltally.sources.csv_files import read_feed_files
from tests.support import assert_same_rows, collect_rows, session_settings

USERS, MOVIES, LINKS = 1_500, 30, 3_000


def get_executed_plan_nodes(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return nodes


def get_max_shuffle_records(df):
    shuffle_metrics = (
        node.metrics()
        for node in get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )
    return max(
        (metrics.apply("shuffleRecordsWritten").value() for metrics in shuffle_metrics),
        default=0,
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the row count of the largest shuffle for each table write."""
    sizes, write_table = [], filesystem.write_table

    def write_with_metrics(rows, path):
        sizes.append(get_max_shuffle_records(rows))
        return write_table(rows, path)

    monkeypatch.setattr(filesystem, "write_table", write_with_metrics)
    return sizes


@pytest.fixture
def links(spark):
    """Return user-movie pairs where movies 2n and 2n + 1 share 100 raters who rate no other movies."""
    return spark.range(LINKS).selectExpr(
        "id div 2 AS user_id", f"id % {MOVIES} AS movie_id"
    )


def test_recommendations_are_scored_without_shuffling_candidates(spark, links):
    active_users_df = spark.range(40 * MOVIES).selectExpr(
        f"-1 - id div {MOVIES} AS user_id", f"id % {MOVIES} AS movie_id"
    )
    recs_df = recommend(
        links.union(active_users_df).withColumn("rating", F.lit(5.0)),
        places=1,
        neighbours=10,
    )
    assert get_max_shuffle_records(recs_df) < 3 * LINKS


def test_multi_block_theme_fit_matches_default_without_shuffling_movie_tag_pairs(
    spark, shuffled, monkeypatch
):
    tags_df = spark.range(LINKS).selectExpr(
        "id div 30 AS movie_id", "string(IF(id % 99 = 0, -id, id % 47)) AS tag"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        multi_block_result = collect_rows(
            fit_theme_mixtures(tags_df, themes=2, seed=0, passes=2)
        )
    assert max(shuffled) < LINKS
    monkeypatch.undo()
    assert_same_rows(
        fit_theme_mixtures(tags_df, themes=2, seed=0, passes=2), multi_block_result
    )


@pytest.fixture
def genres(spark):
    """Return movie-genre pairs that assign genres '0' to '4' to every movie."""
    return spark.range(5 * MOVIES).selectExpr(
        "id div 5 AS movie_id", "string(id % 5) AS genre"
    )


def test_user_genre_counts_do_not_shuffle_exploded_genres(links, genres):
    counts_df = count_user_movies_per_genre(links, genres)
    assert_same_rows(
        counts_df, [(user, genre, 2) for user in range(USERS) for genre in "01234"]
    )
    assert get_max_shuffle_records(counts_df) <= LINKS


def test_rater_counts_do_not_shuffle_exploded_genres(links, genres):
    anonymous_df = links.filter("user_id = 0").selectExpr(
        "NULL AS user_id", "movie_id", "1 AS event_epoch"
    )
    ratings_df = (
        links.withColumn("event_epoch", F.lit(0))
        .union(anonymous_df)
        .withColumn("rating", F.lit(3.0))
    )
    yearly_counts = [
        ("unknown", LINKS, USERS, MOVIES),
        ("1970", 2, 0, 2),
        ("all", LINKS + 2, USERS, MOVIES),
    ]
    result_df = aggregate_by_genre_and_year(ratings_df, genres)
    assert_same_rows(
        result_df,
        [(genre, *counts, 3.0) for genre in "01234" for counts in yearly_counts],
    )
    assert get_max_shuffle_records(result_df) <= LINKS + 2


def test_activity_profiles_do_not_shuffle_exploded_genres(
    spark, links, genres, shuffled
):
    tags_df = spark.range(-1, 1).toDF("user_id")
    profiles_df = build_activity_profiles(
        links.withColumn("rating", F.lit(3.0)), tags_df, genres
    )
    rater_profiles = [(user, 2, 2, int(user == 0), 3.0, "0") for user in range(USERS)]
    assert_same_rows(profiles_df, [*rater_profiles, (-1, 0, 0, 1, None, None)])
    assert max(get_max_shuffle_records(profiles_df), *shuffled) <= LINKS + 2


def test_bias_model_iterations_do_not_shuffle_per_rating_or_per_user_rows(
    links, shuffled
):
    model = BiasModel.fit(
        links.withColumn("rating", 2.0 + 2 * (F.col("movie_id") % 2)),
        damping=100,
        sweeps=2,
    )
    assert_same_rows(
        model.movies.select("movie_id", "offset"),
        [(movie, movie % 2 - 0.5) for movie in range(MOVIES)],
    )
    assert max(shuffled[1:]) < 100


def test_tag_sets_are_compared_in_single_row_unless_over_size_limit(spark, monkeypatch):
    tags_df = spark.range(6).selectExpr(
        "id AS movie_id", "explode(sequence(1, 10 * (id + 1))) AS tag"
    )
    expected = [
        (a, b, (min(a, b) + 1) / (max(a, b) + 1))
        for a in range(6)
        for b in range(6)
        if a != b
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        similar_df = find_similar_by_tags(tags_df, places=5, min_tags=3, neighbours=5)
        assert get_max_shuffle_records(similar_df) <= tags_df.count()
    assert_same_rows(similar_df, expected)
    monkeypatch.setattr("reeltally.operators.tag_similarity.TAGS_PER_LIST", 30)
    assert_same_rows(
        find_similar_by_tags(tags_df, places=5, min_tags=3, neighbours=5), expected
    )


def test_csv_header_is_detected_without_sorting_records(spark, tmp_path):
    (tmp_path / "tags.csv").write_text(
        "\n" * 1_500 + "tag,movieId\n" + "funny,1\n" * 500
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_feed_files(spark, str(tmp_path), TAGS).select(
            "fields.movieId", "fields.tag"
        )
        assert collect_rows(df) == [("1", "funny")] * 500
        sort_subtrees = [
            node.toString()
            for node in get_executed_plan_nodes(df)
            if node.nodeName() == "Sort"
        ]
    assert all("HashAggregate" in subtree for subtree in sort_subtrees)
