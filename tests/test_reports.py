"""Tests for the sample and report jobs, using a dataset small enough to verify by hand."""

from collections import Counter
from pathlib import Path

import pytest

from reeltally.feeds import MOVIES, RATINGS, TAGS
from reeltally.plans.registry import JOBS
from reeltally.plans.reports import jobs
from reeltally.sources.scratch import get_shared_folder
from tests.support import read_csv_files, records, collect_rows

EXPECTED_TOP_MOVIES = [
    ["movie_id", "title", "rating_count", "avg_rating"],
    ["2", "Two", "11", "4.0"],
    ["2", "Two, again", "11", "4.0"],
    ["4", "", "12", "4.0"],
    ["3", "Three", "22", "1.0"],
]
EXPECTED_WORST_TAGS = [
    ["tag", "rating_count", "avg_rating"],
    ["", "22", "1.0"],
    ["dull", "55", "1.6"],
    ["gem", "20", "5.0"],
]
EXPECTED_MOVIES_OF_WORST_TAGS = [
    ["tag", "movie_id", "title", "rating_count", "avg_rating"],
    ["", "3", "Three", "22", "1.0"],
    ["dull", "2", "Two", "11", "4.0"],
    ["dull", "2", "Two, again", "11", "4.0"],
    ["dull", "3", "Three", "44", "1.0"],
    ["gem", "1", "One", "20", "5.0"],
]
EXPECTED_REPORTS = {
    "top_rated_movies": EXPECTED_TOP_MOVIES,
    "worst_rated_tags": EXPECTED_WORST_TAGS,
    "movies_of_worst_tags": EXPECTED_MOVIES_OF_WORST_TAGS,
}


@pytest.fixture
def small_case(data):
    """Return a small dataset covering the report edge cases.

    Movie 1 is one rating short of qualifying, movie 2 has two catalogue entries, movie 3 has a duplicate tag,
    and movie 4 is missing from the catalogue and ties with movie 2 on average rating.
    """
    ratings = [(1, 5.0)] * 10 + [(2, 4.0)] * 11 + [(3, 1.0)] * 22 + [(4, 4.0)] * 12
    tags = [
        (3, "dull"),
        (3, "dull"),
        (2, "dull"),
        (9, "dull"),
        (3, ""),
        (1, "gem"),
        (1, "gem"),
        (1, "Gem"),
    ]
    data.add(
        movie_messages=records(
            MOVIES,
            [(1, "One", ""), (2, "Two, again", ""), (2, "Two", ""), (3, "Three", "")],
        ),
        rating_messages=records(
            RATINGS, [(None, movie, rating, 1) for movie, rating in ratings]
        ),
        tag_messages=records(TAGS, [(7, movie, tag, 1) for movie, tag in tags]),
    )
    return data


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_is_written_in_sorted_order(spark, small_case, output_dir, name):
    getattr(jobs, name)(spark, small_case.path, output_dir=output_dir)
    assert read_csv_files(f"{output_dir}/{name}") == [EXPECTED_REPORTS[name]]


def test_min_count_and_top_n_are_configurable(spark, small_case):
    top_movies_df = jobs.top_rated_movies(spark, small_case.path, min_count=9, places=2)
    assert collect_rows(top_movies_df) == [(1, "One", 10, 5.0), (2, "Two", 11, 4.0)]


def test_full_run_overwrites_output_of_interrupted_run(spark, small_case, output_dir):
    folders = [*EXPECTED_REPORTS, "movies_sample", "ratings_sample", "tags_sample"]
    for name in folders:
        Path(output_dir, name, "_temporary").mkdir(parents=True)
        Path(output_dir, name, "stale.csv").write_text("stale\n")
    jobs.full_report_run(
        spark, small_case.path, output_dir=output_dir, single_file=True
    )
    outputs = {name: read_csv_files(f"{output_dir}/{name}") for name in folders}
    assert {name: outputs[name] for name in EXPECTED_REPORTS} == {
        name: [report] for name, report in EXPECTED_REPORTS.items()
    }
    assert [
        list(map(len, outputs[f"{feed.name}_sample"]))
        for feed in (MOVIES, RATINGS, TAGS)
    ] == [[5], [21], [9]]


@pytest.mark.parametrize("feed", [MOVIES, RATINGS, TAGS], ids=lambda feed: feed.name)
def test_sample_writes_twenty_decoded_rows_to_single_file(
    spark, odd_data, output_dir, feed
):
    sample = collect_rows(
        getattr(jobs, f"sample_{feed.name}")(
            spark, odd_data.path, output_dir=output_dir
        )
    )
    decoded = odd_data.sql(f"SELECT {', '.join(feed.columns)} FROM decoded_{feed.name}")
    assert len(sample) == 20 and not Counter(sample) - Counter(decoded)
    assert [
        (file[0], len(file))
        for file in read_csv_files(f"{output_dir}/{feed.name}_sample")
    ] == [(feed.columns, 21)]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("worst_rated_tags", None),
        ("worst_tag_uses", "tag"),
        ("worst_tags_per_genre", "place"),
        ("stream_worst_rated_tags", "worst_place"),
        ("backfill_ranking_history", "place"),
    ],
)
def test_mean_rating_ties_are_broken_by_tag_regardless_of_usage_count(
    spark, data, name, order
):
    ratings = [(1, 1, rating, 1) for rating in [1.0] * 10 + [0.7]]
    tags = [(1, 1, tag, 1) for tag in "abcdezzz"]
    data.add(movies=[(1, "One", "Drama")], ratings=ratings, movie_tags=tags)
    data.add(
        rating_messages=records(RATINGS, ratings), tag_messages=records(TAGS, tags)
    )
    result_df = JOBS[name](spark, data.path)
    ranked_df = (
        result_df.dropna(subset=["tag", order]).orderBy(order) if order else result_df
    )
    assert "".join(tag for (tag,) in collect_rows(ranked_df.select("tag"))) == "abcde"


@pytest.mark.parametrize(
    "name",
    [
        "full_report_run",
        "recommend_movies",
        "refresh_tag_stats",
        "movie_change_history",
    ],
)
def test_job_cleans_up_scratch_tables_after_writing_output(
    spark, small_case, output_dir, name
):
    small_case.add(ratings=[(1, 1, 4.0, 1), (2, 2, 4.0, 1)])
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.glob("*/scratch-*"))
    assert JOBS[name](spark, small_case.path, output_dir=output_dir).collect()
    assert set(shared_dir.glob("*/scratch-*")) == existing_paths
