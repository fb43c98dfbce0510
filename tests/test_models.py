"""Test models against held-out data, closed-form solutions and synthetic data with known structure."""

import logging
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reeltally.models.recommender import recommend
from reeltally.models.themes import fit_theme_mixtures
from reeltally.operators.overlap import ITEMS_PER_BLOCK
from reeltally.plans.learning import jobs
from reeltally.plans.learning.jobs import CUTOFF_EPOCH
from tests.support import assert_same_rows, create_df, collect_rows

THEMES = ("space", "love")


@pytest.fixture(params=["odd_data", "sample_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


def split_ratings(data):
    ratings = data.sql(
        f"SELECT user_id, movie_id, rating, event_epoch >= {CUTOFF_EPOCH} FROM user_ratings"
    )
    return [row[:3] for row in ratings if not row[3]], [
        row[:3] for row in ratings if row[3]
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_predictions_outperform_movie_mean_baseline(spark, sample_data, caplog):
    train, holdout = split_ratings(sample_data)
    with caplog.at_level(logging.INFO, "reeltally"):
        result = collect_rows(jobs.predict_ratings(spark, sample_data.path))
    predicted = {(user, movie): rating for user, movie, rating in result}
    assert len(result) == len({row[:2] for row in holdout}) and all(
        0.5 <= row[2] <= 5 for row in result
    )

    means = {
        movie: np.mean(ratings)
        for movie, ratings in group_by_key(row[1:] for row in train).items()
    }
    global_mean = np.mean([row[2] for row in train])
    model_rmse = math.sqrt(
        np.mean(
            [(predicted[user, movie] - rating) ** 2 for user, movie, rating in holdout]
        )
    )
    baseline_rmse = math.sqrt(
        np.mean(
            [
                (means.get(movie, global_mean) - rating) ** 2
                for _, movie, rating in holdout
            ]
        )
    )
    assert model_rmse <= 0.99 * baseline_rmse
    assert caplog.records[-1].args == pytest.approx(
        (len(holdout), model_rmse, baseline_rmse)
    )


def test_predictions_ignore_holdout_ratings_and_are_clipped_to_rating_scale(
    spark, data
):
    train = [
        (1, 1, 9.0, None),
        (2, 2, -3.0, CUTOFF_EPOCH - 1),
        (None, 1, 1.0, 1),
        (1, 1, math.inf, 1),
    ]
    data.add(ratings=[*train, *((i, i, 0.5, CUTOFF_EPOCH) for i in (1, 2, 3, 3))])
    assert_same_rows(
        jobs.predict_ratings(spark, data.path, damping=1),
        [(1, 1, 5.0), (2, 2, 0.5), (3, 3, 3.0)],
    )


def test_predictions_are_empty_without_training_data(spark, data):
    data.add(
        ratings=[(1, 1, 3.0, CUTOFF_EPOCH)],
        movies=[(5, "Held out", "Drama")],
        movie_tags=[(1, 5, "sad", 1)],
    )
    assert collect_rows(jobs.predict_ratings(spark, data.path)) == []
    assert collect_rows(jobs.predict_genre_from_tags(spark, data.path)) == []


def get_validated_recommendations(spark, data):
    """Return the recommended movies and the movies rated in the training set, each keyed by user.

    Asserts that each user's recommendations are complete, sorted by score and exclude already rated movies.
    """
    rated = {
        user: set(movies)
        for user, movies in group_by_key(
            row[:2] for row in split_ratings(data)[0]
        ).items()
    }
    movies = set().union(*rated.values())
    recs = group_by_key(
        (user, rest)
        for user, *rest in sorted(collect_rows(jobs.recommend_movies(spark, data.path)))
    )
    assert recs.keys() <= rated.keys()
    for user, seen in rated.items():
        ranks, rec_ids, scores = (
            [row[column] for row in recs[user]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(movies) - len(seen)) + 1))
        assert (
            len(set(rec_ids)) == len(rec_ids)
            and movies.issuperset(rec_ids)
            and seen.isdisjoint(rec_ids)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {user: {row[1] for row in rows} for user, rows in recs.items()}, rated


def test_recommendations_are_complete_even_for_the_most_active_user(spark, odd_data):
    get_validated_recommendations(spark, odd_data)


def test_recommendations_outperform_random_and_cover_more_movies_than_popularity_baseline(
    spark, sample_data
):
    recs, rated = get_validated_recommendations(spark, sample_data)
    train, holdout = split_ratings(sample_data)
    by_popularity = [
        movie for movie, _ in Counter(row[1] for row in train).most_common()
    ]
    train_movies = set(by_popularity)
    relevant = {
        (user, movie)
        for user, movie, rating in holdout
        if rating >= 4
        and user in rated
        and movie in train_movies
        and movie not in rated[user]
    }
    expected_random_hits = sum(
        10 / (len(by_popularity) - len(rated[user])) for user, _ in relevant
    )
    assert (
        sum(movie in recs[user] for user, movie in relevant) >= 3 * expected_random_hits
    )
    baseline_recs = (
        [movie for movie in by_popularity[: len(seen) + 10] if movie not in seen][:10]
        for seen in rated.values()
    )
    assert len(set().union(*recs.values())) > len(set().union(*baseline_recs))


@pytest.mark.parametrize("size", [6, ITEMS_PER_BLOCK + 50], ids=["one list", "tiles"])
def test_all_movies_with_identical_raters_can_be_neighbours(spark, size):
    ratings = [(user, movie, 5.0) for user in range(10) for movie in range(size)] + [
        (99, 0, 5.0)
    ]
    recs_df = recommend(
        create_df(spark, "user_id bigint, movie_id bigint, rating double", ratings),
        size,
        neighbours=size,
    )
    scores = dict(
        collect_rows(recs_df.filter("user_id = 99").select("movie_id", "score"))
    )
    popularity_score = 10 / 11
    assert scores.keys() == set(range(1, size))
    assert max(scores.values()) == min(scores.values()) > popularity_score


def test_tag_effect_loss_matches_closed_form_ridge_solution(spark, any_data):
    assert_tag_effects_are_optimal(spark, any_data)


def assert_tag_effects_are_optimal(spark, data):
    means = dict(
        data.sql(
            "SELECT movie_id, avg(rating) FROM finite_ratings GROUP BY 1 HAVING count(*) > 10"
        )
    )
    pairs = data.sql("SELECT DISTINCT tag, movie_id FROM usable_tags")
    movies_by_tag = {
        tag: set(movies)
        for tag, movies in group_by_key(
            pair for pair in pairs if pair[1] in means
        ).items()
    }
    result = collect_rows(jobs.tag_effect_model(spark, data.path))
    features = [
        (tag, len(movies)) for tag, movies in movies_by_tag.items() if len(movies) > 10
    ]
    assert_same_rows([row[:2] for row in result], features)

    design = np.array(
        [[movie in movies_by_tag[tag] for tag, *_ in result] for movie in means],
        dtype=float,
    )
    targets = np.array(list(means.values())) - np.mean(list(means.values()))

    def ridge_loss(weights):
        return np.sum((targets - design @ weights) ** 2) + 10 * weights @ weights

    optimal_weights = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(result)), design.T @ targets
    )
    assert ridge_loss(np.array([row[2] for row in result])) <= 1.002 * ridge_loss(
        optimal_weights
    )


def test_genre_predictions_outperform_majority_class_baseline(
    spark, sample_data, caplog
):
    labels = dict(sample_data.sql("""
            SELECT movie_id, min(nullif(trim(split_part(genres, '|', 1), ' '), ''))
            FROM usable_tags LEFT JOIN movies USING (movie_id) GROUP BY movie_id
        """))
    train = {movie: genre for movie, genre in labels.items() if genre and movie % 5}
    with caplog.at_level(logging.INFO, "reeltally"):
        result = collect_rows(jobs.predict_genre_from_tags(spark, sample_data.path))
    assert_same_rows(
        [row[:2] for row in result],
        [label for label in labels.items() if label[0] not in train],
    )

    majority_class = Counter(sorted(train.values())).most_common(1)[0][0]
    holdout_hits = [
        (label == predicted, label == majority_class)
        for _, label, predicted in result
        if label
    ]
    model_accuracy, baseline_accuracy = np.mean(holdout_hits, axis=0)
    assert model_accuracy >= baseline_accuracy + 0.25
    assert caplog.records[-1].args == pytest.approx(
        (len(holdout_hits), model_accuracy, baseline_accuracy)
    )


def test_genre_prediction_uses_only_tags(spark, data):
    genres = {
        1: " Horror |Drama",
        2: "Comedy",
        3: "Comedy",
        5: "Western",
        6: "|Drama",
        7: None,
    }
    tags = {
        1: "scary",
        2: "funny",
        3: "funny",
        5: " SCARY",
        6: "unheard of",
        7: "",
        8: "scary",
        9: None,
        None: "scary",
    }
    data.add(
        movies=[(movie, "Title", names) for movie, names in genres.items()],
        movie_tags=[(None, movie, tag, None) for movie, tag in tags.items()],
    )
    expected = [
        (5, "Western", "Horror"),
        (6, None, "Comedy"),
        (7, None, "Comedy"),
        (8, None, "Horror"),
    ]
    assert_same_rows(jobs.predict_genre_from_tags(spark, data.path), expected)


def test_users_are_assigned_to_nearest_segment_centroid(spark, any_data):
    rows = any_data.sql(
        "SELECT user_id, genre, count(*) FROM links JOIN movie_genres USING (movie_id) GROUP BY ALL"
    )
    counts = {(user, genre): count for user, genre, count in rows}
    genres = {genre for _, genre in counts}
    users, segments, distances = zip(
        *collect_rows(jobs.user_taste_segments(spark, any_data.path)), strict=True
    )
    assert sorted(users) == sorted({user for user, _ in counts}) and set(
        segments
    ) == set(range(8))

    profiles = np.array(
        [[counts.get((user, genre), 0) for genre in genres] for user in users],
        dtype=float,
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[np.equal(segments, segment)].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(users)), segments], atol=1e-7
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.9
    assert np.sum(np.square(distances)) <= 0.75 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_rare_genres_separate_users_at_high_genre_cardinality(spark, data):
    common_pairs = [(user, movie) for user in range(101) for movie in range(255)]
    rare_pairs = [(1_000 + user, 255 + user // 100) for user in range(800)]
    data.add(
        movies=[(movie, "Title", f"genre {movie}") for movie in range(263)],
        ratings=[(user, movie, 3.0, None) for user, movie in common_pairs + rare_pairs],
    )
    profiles = np.zeros((901, 263))
    profiles[:101, :255], profiles[np.arange(101, 901), 255 + np.arange(800) // 100] = (
        1 / 255,
        1,
    )
    distances = [
        distance
        for *_, distance in collect_rows(jobs.user_taste_segments(spark, data.path))
    ]
    assert np.sum(np.square(distances)) <= 0.25 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, data):
    data.add(
        movies=[(1, "One", "Drama"), (2, "Two", "Noir"), (3, "Three", None)],
        ratings=[
            (user, movie, 3.0, None)
            for user, movie in ((1, 1), (2, 1), (3, 2), (4, 3), (None, 1))
        ],
    )
    assignments = {
        user: rest
        for user, *rest in collect_rows(jobs.user_taste_segments(spark, data.path))
    }
    assert (
        assignments.keys() == {1, 2, 3}
        and assignments[1] == assignments[2] != assignments[3]
    )
    assert [distance for _, distance in assignments.values()] == [0, 0, 0]


@pytest.fixture
def two_themes():
    """Return (movie, tag) pairs with space tags for even movie IDs and love tags for odd ones."""
    rng = random.Random(0)
    return [
        (movie, f"{THEMES[movie % 2]} {i}")
        for movie in range(200)
        for i in rng.sample(range(6), 4)
    ]


def test_theme_model_recovers_known_themes(spark, data, two_themes):
    edge_cases = [(500, "only here"), (None, "space 1"), (501, None)]
    data.add(
        movie_tags=[(None, movie, tag, None) for movie, tag in two_themes + edge_cases]
    )
    result = collect_rows(jobs.learn_tag_themes(spark, data.path, themes=2))
    mixtures = group_by_key(
        (movie, (weight, name)) for movie, _, name, weight in result
    )
    assert mixtures.keys() == {*range(200), 500} and [
        weight for weight, _ in mixtures[500]
    ] == [0.5, 0.5]
    for movie in range(200):
        weight, name = max(mixtures[movie])
        assert sum(weight for weight, _ in mixtures[movie]) == pytest.approx(1)
        assert weight > 0.8 and all(
            tag.startswith(THEMES[movie % 2]) for tag in name.split(" | ")
        )


def test_theme_model_keeps_rare_tags_as_distinct_terms(spark, two_themes):
    rare_tags = [(movie, f"rare {movie} {i}") for movie in range(200) for i in range(3)]
    mixtures = collect_rows(
        fit_theme_mixtures(
            create_df(spark, "movie_id bigint, tag string", two_themes + rare_tags),
            themes=2,
            seed=0,
        )
    )
    dominant = {movie: theme for movie, theme, _, weight in mixtures if weight > 0.5}
    assert (
        len(dominant) == 200
        and abs(
            np.corrcoef([movie % 2 for movie in dominant], list(dominant.values()))[
                0, 1
            ]
        )
        > 0.8
    )

    single_tag_df = fit_theme_mixtures(
        create_df(spark, "movie_id bigint, tag string", [(1, "only")]),
        themes=2,
        seed=0,
        passes=1,
    )
    assert_same_rows(single_tag_df, [(1, 0, "only", 0.5), (1, 1, "only", 0.5)])
