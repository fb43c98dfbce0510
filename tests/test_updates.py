"""Tests for incremental table update jobs across multiple runs."""

import pytest

from reeltally.feeds import RATINGS, TAGS
from reeltally.plans.tables.files import load_rating_files
from reeltally.plans.tables.updates import (
    append_new_tags,
    merge_current_ratings,
    refresh_tag_stats,
)
from reeltally.sources.bookmark import OffsetCheckpoint
from reeltally.sources.inputs import Inputs
from reeltally.sources.tables import UpsertTable
from tests.support import (
    assert_matches_plain_sql,
    assert_same_rows,
    make_line_rows,
    get_query_plan,
    records,
    collect_rows,
)


def test_merge_is_idempotent_and_ignores_stale_ratings(spark, data, output_dir):
    data.add(
        ratings=[(1, 1, 2.0, 10), (1, 2, 2.0, 10), (1, 3, 2.0, 10)],
        rating_messages=records(
            RATINGS,
            [(1, 1, 5.0, 9), (1, 2, 1.0, 11), (1, 3, 2.0, 10), (1, 4, 3.0, None)],
        ),
    )
    expected = [
        (1, 1, 2.0, 10, "kept"),
        (1, 2, 1.0, 11, "updated"),
        (1, 3, 2.0, 10, "kept"),
        (1, 4, 3.0, None, "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(
            merge_current_ratings(spark, data.path, output_dir=output_dir), expected
        )


def test_incremental_merge_matches_single_run(spark, data, output_dir):
    data.add(ratings=[(1, 1, 2.0, 10)])
    for epoch in (20, 30):
        data.add(
            rating_messages=records(
                RATINGS, [(1, 1, 3.0, epoch), (1, 2, 3.0, epoch)], first_offset=epoch
            )
        )
        merged_df = merge_current_ratings(spark, data.path, output_dir=output_dir)
    assert_matches_plain_sql(merged_df, merge_current_ratings, data)


def test_append_new_tags_is_idempotent(spark, data, output_dir):
    existing_tag = (None, 1, "slow", None)
    new_tag = (None, 1, "Slow", None)
    data.add(
        movie_tags=[existing_tag, existing_tag],
        tag_messages=records(TAGS, [existing_tag, new_tag, new_tag]),
    )
    assert collect_rows(append_new_tags(spark, data.path, output_dir=output_dir)) == [
        new_tag
    ]
    assert collect_rows(append_new_tags(spark, data.path, output_dir=output_dir)) == []
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/all_tags").drop("version"),
        [existing_tag, existing_tag, new_tag],
    )


def test_refresh_counts_records_exactly_once_and_reads_history_only_on_first_run(
    spark, data, output_dir, monkeypatch
):
    data.add(
        ratings=[(1, 1, 2.0, 1)] * 11,
        movie_tags=[(1, 1, "old", 1), (1, 2, "old", 1)],
        rating_messages=records(RATINGS, [(1, 2, 5.0, 1)] * 3),
    )

    def interrupt_commit(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "commit", interrupt_commit)
        refresh_tag_stats(spark, data.path, output_dir=output_dir)

    topics_only = Inputs(spark, live_topics=Inputs(spark, data.path).topics)
    for offset in (0, 1):
        data.add(tag_messages=records(TAGS, [(1, 1, "new", 1)], first_offset=offset))
        assert_matches_plain_sql(
            refresh_tag_stats(spark, topics_only, output_dir=output_dir),
            refresh_tag_stats,
            data,
        )


def test_rejected_lines_are_saved_with_file_line_number_and_reason(
    spark, data, output_dir
):
    data.add(
        rating_lines=make_line_rows(
            RATINGS, "a.csv", ["1,2,3.5,4", "", "1,two,3.5,4", "1,2"]
        )
    )
    assert collect_rows(load_rating_files(spark, data.path, output_dir=output_dir)) == [
        ("a.csv", 2, 1, 2, 3.5, 4)
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/loaded_ratings/rejected"),
        [
            ("a.csv", 4, "1,two,3.5,4", "bad_movie_id"),
            ("a.csv", 5, "1,2", "bad_rating"),
        ],
    )


def test_incremental_refresh_pushes_down_checkpoint_offset_filter(
    spark, data, output_dir
):
    data.add(rating_messages=records(RATINGS, [(1, 2, 5.0, 1)] * 3, first_offset=40))
    refresh_tag_stats(spark, data.path, output_dir=output_dir)
    data.add(
        rating_messages=records(RATINGS, [None], first_offset=43)
        + records(RATINGS, [None], partition=1)
    )
    checkpoint = OffsetCheckpoint(spark, f"{output_dir}/tag_ledger/offsets")
    unread_df = checkpoint.unread(RATINGS, Inputs(spark, data.path).topic(RATINGS))
    assert (
        "PushedFilters: [Or(Not(EqualTo(msg_partition,0)),GreaterThan(msg_offset,42))]"
        in get_query_plan(unread_df)
    )
    assert_same_rows(unread_df.select("msg_partition", "msg_offset"), [(0, 43), (1, 0)])
