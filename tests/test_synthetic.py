from collections import Counter

import pytest

from reeltally.feeds import RATINGS
from reeltally.plans.tables.files import generate_stand_in_files
from reeltally.sources.synthetic import (
    FIRST_EPOCH,
    GENRE_LISTS,
    LAST_EPOCH,
    RATING_SCALE,
    TAG_WORDS,
    SyntheticData,
)
from tests.support import read_csv_files, collect_rows


def test_movie_ids_are_sequential_from_one(spark):
    movies = collect_rows(SyntheticData().movies(spark))
    assert [row[:2] for row in movies] == [
        (movie_id, f"Movie {movie_id}") for movie_id in range(1, 101)
    ]
    assert {row[2] for row in movies} == set(GENRE_LISTS)


@pytest.mark.parametrize(
    ("table", "values"), [("ratings", RATING_SCALE), ("tags", TAG_WORDS)]
)
def test_events_cover_value_ranges_uniformly(spark, table, values):
    data = SyntheticData(
        movie_count=10, user_count=5, rating_count=20_000, tag_count=20_000
    )
    events = collect_rows(getattr(data, table)(spark))
    counts = Counter(event[:3] for event in events)
    assert counts.keys() == {
        (user, movie, value)
        for user in range(1, 6)
        for movie in range(1, 11)
        for value in values
    }
    assert counts.total() == 20_000 and max(counts.values()) < 80
    assert all(FIRST_EPOCH <= event[3] <= LAST_EPOCH for event in events)


def test_rows_are_deterministic_per_seed(spark):
    first, same_seed, other_seed = (
        collect_rows(SyntheticData(seed=seed).ratings(spark)) for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed


def test_events_require_at_least_one_movie_and_user():
    with pytest.raises(ValueError, match="a movie and a user"):
        SyntheticData(movie_count=0)


def test_synthetic_files_match_stored_table_row_counts(spark, data, output_dir):
    data.add(
        movies=[(70, "Real", None)] * 2,
        ratings=[(None, 80, None, None)] * 50 + [(90, None, 1.0, 1)],
    )
    profile = collect_rows(
        generate_stand_in_files(spark, data.path, output_dir=output_dir)
    )
    assert {
        (table, row_count, null_count)
        for table, _, row_count, null_count, *_ in profile
    } == {
        ("movies", 2, 0),
        ("ratings", 51, 0),
        ("movie_tags", 0, 0),
    }
    [[header, *ratings]] = read_csv_files(f"{output_dir}/stand_in_files/ratings.csv")
    assert header == RATINGS.wire_names and {tuple(row[:2]) for row in ratings} == {
        ("1", "1"),
        ("1", "2"),
    }
