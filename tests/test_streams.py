"""Test each streaming job with out-of-order records across multiple micro-batches, including crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reeltally.feeds import RATINGS, TAGS
from reeltally.plans.registry import JOBS
from reeltally.sources.inputs import Inputs
from reeltally.sources.tables import BucketedTotalsTable
from reeltally.streaming.activity import UserSessions
from reeltally.streaming.consumer import Consumer
from reeltally.streaming.ingest import TopicIngest
from reeltally.streaming.rankings import TopRatedMovies, WorstRatedTags
from tests.support import (
    DataFolder,
    assert_matches_plain_sql,
    assert_same_rows,
    records,
    collect_rows,
    count_scanned_rows,
)


def inject_failure_after_save(monkeypatch, crash_version):
    """Fail after a batch is saved but before it is checkpointed, so that a restart must reprocess it."""
    for consumer_cls in Consumer.__subclasses__():

        def apply(self, batch, version, original_apply=consumer_cls.apply):
            original_apply(self, batch, version)
            if version == crash_version:
                raise RuntimeError("made-up crash")

        monkeypatch.setattr(consumer_cls, "apply", apply)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_job_resumes_and_matches_reference_sql(
    spark, odd_parts, tmp_path, output_dir, monkeypatch, name
):
    data = DataFolder(tmp_path / "data")
    inputs = Inputs(spark, data.path, stream_options={"maxFilesPerTrigger": "1"})
    *early_parts, late_part = map(dict, odd_parts)
    for part in early_parts:
        data.add(**part)
    data.add(movies=late_part.pop("movies"))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_failure_after_save(patch, crash_version=2)
        JOBS[name](spark, inputs, output_dir=output_dir)

    data.add(**late_part)
    assert_matches_plain_sql(
        JOBS[name](spark, inputs, output_dir=output_dir), JOBS[name], data
    )


def test_late_rating_at_gap_boundary_merges_only_adjacent_sessions(
    spark, data, output_dir
):
    for epochs in ([1_000, 10_000, 13_600, 20_000], [11_800]):
        data.add(
            rating_messages=records(
                RATINGS,
                [(1, 7, 3.0, epoch) for epoch in epochs],
                first_offset=epochs[0],
            )
        )
        sessions_df = JOBS["stream_user_sessions"](
            spark, data.path, output_dir=output_dir
        )
    assert_same_rows(
        sessions_df,
        [(1, 1_000, 1_000, 1, 1), (1, 10_000, 13_600, 3, 1), (1, 20_000, 20_000, 1, 1)],
    )
    changes_df = spark.read.parquet(
        f"{output_dir}/user_sessions/sessions/changes/version=2"
    )
    assert_same_rows(
        changes_df.select("end_epoch", "weight"),
        [(10_000, -1), (13_600, -1), (13_600, 1)],
    )


def test_tag_matches_rating_from_previous_run_at_one_hour_boundary(
    spark, data, output_dir
):
    data.add(
        rating_messages=records(RATINGS, [(1, 7, 3.0, 9_999), (1, 7, 4.0, 10_000)])
    )
    JOBS["stream_match_tags_to_ratings"](spark, data.path, output_dir=output_dir)
    data.add(tag_messages=records(TAGS, [(1, 7, "late", 13_600)]))
    matches_df = JOBS["stream_match_tags_to_ratings"](
        spark, data.path, output_dir=output_dir
    )
    assert collect_rows(matches_df.select("tag", "rating", "lag_seconds")) == [
        ("late", 4.0, 3_600)
    ]


def test_running_job_refreshes_ranking_after_each_batch(spark, data, output_dir):
    job = TopRatedMovies(spark, output_dir, min_count=0, places=1)
    data.add(rating_messages=records(RATINGS, [(1, 1, 5.0, 1), (1, 2, 4.0, 1)]))
    query = job.start(
        Inputs(spark, data.path).topic(RATINGS).read_stream(), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_rows(job.podium.read()) == [(1, 1, 1, 5.0)]
        data.add(rating_messages=records(RATINGS, [(2, 1, 1.0, 1)], first_offset=2))
        query.processAllAvailable()
        assert collect_rows(job.podium.read()) == [(1, 2, 1, 4.0)]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_failure_in_one_topic_stops_all_ingestion_queries(spark, data, monkeypatch):
    def apply(self, batch, version):
        if self.feed is TAGS:
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(TopicIngest, "apply", apply)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        JOBS["stream_ingest_topics"](spark, data.path, every="1 second")
    assert spark.streams.active == []


def rated_slots(numbers):
    """Generate one rating event every ten minutes, assigned round-robin to 5,000 users."""
    epoch = F.col("id") * 600
    columns = {
        "user_id": F.col("id") % 5_000,
        "slot": F.floor(epoch / 1_800),
        "movie_id": F.col("id"),
    }
    return numbers.withColumns(
        {**columns, "start_epoch": epoch, "end_epoch": epoch, "rating_count": F.lit(1)}
    )


def rated_and_tagged(numbers):
    """Generate one rating and one unique tag per movie."""
    tag = F.explode(F.array(F.lit(None), F.col("id").cast("string"))).alias("tag")
    return numbers.select(
        F.col("id").alias("movie_id"), F.lit(3.0).alias("rating"), tag
    )


@pytest.mark.parametrize(
    ("kind", "events"),
    [(UserSessions, rated_slots), (WorstRatedTags, rated_and_tagged)],
)
def test_small_batch_with_very_late_record_avoids_full_history_scan(
    spark, output_dir, monkeypatch, kind, events
):
    job = kind(spark, output_dir)
    history_size = 400_000
    scanned_counts = []
    job.apply(events(spark.range(history_size)), 1)

    def read_parts(*args, original_read=BucketedTotalsTable.read_parts, **kwargs):
        scanned_counts.append(
            count_scanned_rows(parts_df := original_read(*args, **kwargs))
        )
        return parts_df

    monkeypatch.setattr(BucketedTotalsTable, "read_parts", read_parts)
    job.apply(events(spark.range(0, history_size, history_size - 1)), 2)
    assert scanned_counts and all(
        0 < count < history_size / 10 for count in scanned_counts
    )
