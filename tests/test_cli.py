from collections import defaultdict
from statistics import fmean

import pytest

from reeltally.cli import main
from reeltally.feeds import RATINGS
from reeltally.plans.registry import JOBS
from tests.support import read_csv_files, records, collect_rows


def test_generate_publish_report_end_to_end(spark, tmp_path):
    files_dir, topics_dir, reports_dir = (
        str(tmp_path / name) for name in ("files", "topics", "reports")
    )
    main(["generate", "--output", files_dir])
    main(
        [
            "publish",
            "--input",
            files_dir,
            "--topics",
            topics_dir,
            "--ratings-topic",
            "stars",
        ]
    )
    main(
        [
            "report",
            "--topics",
            topics_dir,
            "--ratings-topic",
            "stars",
            "--output",
            reports_dir,
            "--places",
            "3",
        ]
    )

    ratings_by_movie = defaultdict(list)
    for _, movie, rating, _ in read_csv_files(f"{files_dir}/ratings.csv")[0][1:]:
        ratings_by_movie[int(movie)].append(float(rating))
    ranked = sorted(
        (-fmean(ratings), movie, len(ratings))
        for movie, ratings in ratings_by_movie.items()
        if len(ratings) > 10
    )
    expected = [
        [str(movie), f"Movie {movie}", str(count), str(-neg_mean)]
        for neg_mean, movie, count in ranked[:3]
    ]
    assert read_csv_files(f"{reports_dir}/top_rated_movies")[0][1:] == expected


def test_runs_job_by_name_with_settings(spark, data, output_dir):
    data.add(ratings=[(1, 1, 4.0, 1)], movie_tags=[(1, 1, "good", 1)])
    main(
        [
            "run",
            "tag_rating_stats",
            "--data",
            data.path,
            "--set",
            "min_count=0",
            "--save",
            output_dir,
        ]
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [("good", 1, 1, 4.0)]


def test_streaming_job_accepts_micro_batch_size_option(spark, data, output_dir):
    data.add(rating_messages=records(RATINGS, [(1, 1, 4.0, 1)] * 2))
    batch_size_args = ["--topic-option", "maxFilesPerTrigger=1"]
    main(
        [
            "run",
            "stream_dedupe_ratings",
            "--data",
            data.path,
            "--output",
            output_dir,
            *batch_size_args,
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/distinct_ratings/table").select(
            "rating", "version"
        )
    ) == [(4.0, 2)]


def test_rejects_unknown_setting():
    with pytest.raises(SystemExit, match="has no setting colour. It has: min_count"):
        main(["run", "tag_rating_stats", "--set", "colour=red"])


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys() and all(
        description.endswith(".") for description in listed_jobs.values()
    )
