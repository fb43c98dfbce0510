"""Tests for message encoding and decoding. The malformed messages are synthetic."""

import json
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.feeds import FEEDS, MOVIES, RATINGS, TAGS
from reeltally.operators.messages import (
    decode,
    encode,
    add_string_fields,
    validate_records,
)
from reeltally.sources.topics import RECORD_SCHEMA
from tests.support import assert_same_rows, create_df, records, collect_rows

IDS = st.integers(-(2**63), 2**63 - 1)
NULLABLE_IDS = st.none() | IDS
TEXTS = st.text() | st.text('ab "\\,:{}\n\ufffd')
TAG_ROWS = st.lists(
    st.tuples(NULLABLE_IDS, IDS, TEXTS, NULLABLE_IDS), min_size=100, max_size=100
)
RATING_ROWS = st.lists(
    st.tuples(NULLABLE_IDS, IDS, st.floats(allow_nan=False), NULLABLE_IDS),
    min_size=100,
    max_size=100,
)


def topic(spark, feed, values):
    return create_df(spark, RECORD_SCHEMA, records(feed, values)).repartition(1)


@given(rows=TAG_ROWS)
def test_tags_round_trip(spark, rows):
    assert_same_rows(
        decode(
            encode(add_string_fields(create_df(spark, TAGS.schema, rows), TAGS)), TAGS
        ),
        rows,
    )


@given(rows=RATING_ROWS)
def test_ratings_round_trip_without_precision_loss(spark, rows):
    decoded_df = decode(
        encode(add_string_fields(create_df(spark, RATINGS.schema, rows), RATINGS)),
        RATINGS,
    )
    assert collect_rows(decoded_df) == rows


@given(tags=st.lists(TEXTS, min_size=100, max_size=100))
def test_decode_ignores_json_formatting(spark, tags):
    styles = [
        {},
        {"ensure_ascii": False},
        {"separators": (",", ":")},
        {"indent": 1},
        {"sort_keys": True},
    ]
    payloads = [
        {"userId": "1", "movieId": "2", "tag": tag, "timestamp": "3"} for tag in tags
    ]
    values = [
        json.dumps(payload, **style).encode()
        for style in styles
        for payload in payloads
    ]
    assert_same_rows(
        decode(topic(spark, TAGS, values), TAGS),
        [(1, 2, tag, 3) for tag in tags] * len(styles),
    )


def test_messages_are_keyed_and_partitioned_by_movie_id(spark):
    movies_df = create_df(
        spark, MOVIES.schema, [(2**40, "Caf\u00e9", ""), (None, None, "Drama")]
    )
    messages = collect_rows(encode(add_string_fields(movies_df, MOVIES), partitions=7))
    key = str(2**40).encode()
    assert [
        (key, list(json.loads(value).items()), partition)
        for key, value, partition in messages
    ] == [
        (
            key,
            [("movieId", key.decode()), ("title", "Caf\u00e9"), ("genres", "")],
            zlib.crc32(key) % 7,
        ),
        (None, [("movieId", None), ("title", None), ("genres", "Drama")], 0),
    ]


def test_unquoted_numbers_are_parsed_as_literal_text(spark):
    values = [
        b'{"movieId": 10000009789.0, "title": 1.50, "genres": "a: 1.0"}',
        b'{"movieId": 1e3}',
    ]
    assert collect_rows(decode(topic(spark, MOVIES, values), MOVIES)) == [
        (10_000_009_789, "1.50", "a: 1.0")
    ]


def test_invalid_records_get_first_matching_rejection_reason(spark):
    reasons = {
        None: "no_value",
        b"": "no_value",
        b" ": "not_an_object",
        b'"text"': "not_an_object",
        b'""': "not_an_object",
        b"null": "not_an_object",
        b'{"movieId": "1", "rating": "4"': "not_an_object",
        b'{"movieId": "1", "rating": "4", "origin": {"app": "tv"}': "not_an_object",
        b'{"movieId": "1", "rating": "4"} and more': "not_an_object",
        b'[{"movieId": "1", "rating": "4"}]': "not_an_object",
        b"{'movieId': '1', 'rating': '4'}": "not_an_object",
        b'{"movieId": "1", "rating": "4", "note": "\xff"}': "not_an_object",
        b"{}": "bad_movie_id",
        b'{"MOVIEID": "1", "rating": "4"}': "bad_movie_id",
        b'{"movieId": "one", "rating": "four"}': "bad_movie_id",
        b'{"movieId": "1"}': "bad_rating",
        b'{"movieId": "1", "rating": "NaN"}': "bad_rating",
        b' {"movieId": "1", "rating": "Infinity", "userId": "nobody"}\n': None,
    }
    assert (
        dict(
            collect_rows(
                validate_records(topic(spark, RATINGS, reasons), RATINGS).select(
                    "msg_value", "reason"
                )
            )
        )
        == reasons
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_payload_must_be_a_single_complete_json_object(spark, feed):
    fields = b'"movieId": "1", "rating": 4.5, "tag": "a"'
    invalid_suffixes = [
        b'}{"movieId": "2"}',
        b"} junk }",
        b"}}",
        b", 7: 1}",
        b"}, {}",
        b"}]}",
        b"}, {}]}",
        b', "x": "\\q"}',
    ]
    valid_suffixes = [
        b"}",
        b', "extra": {"list": [1.5, {"deep": -2}]}}',
        b', "note": "}{ 7: 1 \\"}"} \r\n',
    ]
    values = [b"{" + fields + suffix for suffix in invalid_suffixes + valid_suffixes]
    reasons = dict(
        collect_rows(
            validate_records(topic(spark, feed, values), feed).select(
                "msg_value", "reason"
            )
        )
    )
    assert [reasons[value] for value in values] == ["not_an_object"] * len(
        invalid_suffixes
    ) + [None] * len(valid_suffixes)
