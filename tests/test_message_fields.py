"""Tests for schema drift detection and message repair. The malformed messages are synthetic."""

from reeltally.feeds import RATINGS, TAGS
from reeltally.operators.messages import decode
from reeltally.plans.topics.decoding import replay_quarantined_messages
from reeltally.plans.topics.health import discover_message_fields
from reeltally.sources.topics import open_topics
from tests.support import assert_same_rows, records


def test_fields_are_counted_by_type_of_last_value(spark, data):
    values = [
        (1, 2, "null", 3),
        rb'{"movieId": "1", "movieId": 1.5, "t\u0061g": null, "Tag": [{"a": "\""}], "": {"b": 1}, "userId": false}',
        b"{}",
        b'[{"movieId": "1"}]',
    ]
    data.add(tag_messages=records(TAGS, values))
    declared = {
        "userId": {"string": 1, "boolean": 1, "missing": 1},
        "movieId": {"string": 1, "number": 1, "missing": 1},
        "tag": {"string": 1, "null": 1, "missing": 1},
        "timestamp": {"string": 1, "missing": 2},
    }
    expected = [
        ("tags", name, dtype, True, count)
        for name, types in declared.items()
        for dtype, count in types.items()
    ]
    expected += [("tags", "Tag", "array", False, 1), ("tags", "", "object", False, 1)]
    assert_same_rows(
        discover_message_fields(spark, data.path).drop("first_seen", "last_seen"),
        expected,
    )


def test_declared_field_counts_sum_to_topic_object_count(spark, odd_data):
    declared_df = discover_message_fields(spark, odd_data.path).filter("is_declared")
    totals_df = (
        declared_df.groupBy("topic", "field_name")
        .sum("record_count")
        .drop("field_name")
        .distinct()
    )
    assert_same_rows(
        totals_df,
        odd_data.sql(
            "SELECT topic, count(*) FROM record_fields WHERE is_object GROUP BY topic"
        ),
    )


def test_repairable_messages_are_replayed_exactly_once(spark, data, output_dir):
    repairable = {
        b' [ {"movieId": "1", "rating": 4.50} ] ': (None, 1, 4.5),
        b'{"MOVIEID": "2", "movieid": "3", "Rating": "1", "rating": "2", "userid": "8"}': (
            8,
            3,
            2.0,
        ),
        b'{"movieId": null, "MovieId": "4", "rating": "3"}': (None, 77, 3.0),
    }
    unrepairable = [
        None,
        b"{}",
        b'{"movieId": "x", "rating": "3"}',
        b'[{"rating": "3"}, {}]',
        b'{"rating": "3"',
        b"\xff",
    ]
    messages = records(RATINGS, [*repairable, *unrepairable, (1, 2, 3.0, 4)])
    data.add(rating_messages=[(b"77", *record[1:]) for record in messages])

    for _ in range(2):
        result_df = replay_quarantined_messages(spark, data.path, output_dir=output_dir)
        actual_df = result_df.select("msg_offset", "user_id", "movie_id", "rating")
        assert_same_rows(
            actual_df,
            [(offset, *row) for offset, row in enumerate(repairable.values())],
        )
    retry_df = open_topics(
        spark, f"{output_dir}/replay/topics", {"ratings": "ratings_retry"}
    )[RATINGS].read()
    expected = [(str(row[1]).encode(), *row, None) for row in repairable.values()]
    assert_same_rows(decode(retry_df, RATINGS, keep=["msg_key"]), expected)
    unrepaired_df = spark.read.parquet(
        f"{output_dir}/replay/quarantine/ratings"
    ).filter("NOT is_repaired")
    assert_same_rows(
        unrepaired_df.select("msg_value"), [(value,) for value in unrepairable]
    )
