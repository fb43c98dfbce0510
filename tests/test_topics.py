import json
import logging
import zlib
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reeltally.feeds import FEEDS, MOVIES, RATINGS, TAGS
from reeltally.plans.topics.decoding import (
    decode_audit,
    decode_ratings,
    quarantine_messages,
)
from reeltally.plans.topics.publishing import (
    publish_all_topics,
    publish_with_chosen_key,
)
from reeltally.sources.inputs import LINE_TABLES
from reeltally.sources.topics import RECORD_SCHEMA, open_topics
from reeltally.transfer import DeliveryError, deliver
from tests.support import (
    assert_same_rows,
    make_line_rows,
    create_df,
    records,
    collect_rows,
)

# Dummy broker addresses; the tests never connect to them.
BROKERS = "one.invalid:9092,two.invalid:9092"


def create_messages_df(spark, count, value="x"):
    return spark.range(0, count, 1, 2).select(
        F.lit(b"key").alias("msg_key"),
        F.lit(value).cast("binary").alias("msg_value"),
        F.lit(1).alias("msg_partition"),
    )


@pytest.fixture
def topic(spark, output_dir):
    return open_topics(spark, output_dir)[RATINGS]


def test_offsets_are_unique_and_increase_across_sends(spark, topic):
    assert [
        topic.send(create_messages_df(spark, count, value))
        for count, value in ((3, "a"), (0, "b"), (2, "c"))
    ] == [3, 0, 2]
    values_by_offset = dict(
        collect_rows(topic.read().select("msg_offset", "msg_value"))
    )
    assert [values_by_offset[offset] for offset in sorted(values_by_offset)] == [
        b"a",
        b"a",
        b"a",
        b"c",
        b"c",
    ]


def test_send_is_idempotent_per_send_id(spark, topic):
    assert [
        topic.send(create_messages_df(spark, 2), send_id)
        for send_id in ("run-1", "run-11", "run-1")
    ] == [2, 2, 0]
    assert topic.read().count() == 4


def test_failed_delivery_raises_commits_nothing_and_can_be_retried(
    spark, topic, caplog
):
    failing_df = create_messages_df(
        spark,
        4,
        F.when(F.col("id") < 3, "x").otherwise(F.raise_error(F.lit("made-up failure"))),
    )
    with pytest.raises(DeliveryError):
        deliver(failing_df, topic, "first")
    assert "Delivery to topic ratings failed" in caplog.text
    assert (
        deliver(create_messages_df(spark, 4), topic, "first")
        == topic.read().count()
        == 4
    )


def test_republishing_appends_to_configured_topics(spark, data, output_dir, caplog):
    data.add(
        movie_lines=make_line_rows(MOVIES, "a.csv", ["7,Seven,Drama"]),
        tag_lines=make_line_rows(TAGS, "a.csv", ["1"]),
    )
    topics = open_topics(spark, output_dir, {"movies": "films"})
    with caplog.at_level(logging.INFO, "reeltally"):
        publish_all_topics(spark, data.path, topics=topics)
    assert "Sent 1 messages to topic films" in caplog.text
    assert_same_rows(
        publish_all_topics(spark, data.path, topics=topics),
        [("films", 0, 2, 1), ("tags", 0, 2, 0)],
    )


def test_decoding_logs_counts_and_quarantines_malformed_records(
    spark, data, output_dir, caplog
):
    malformed_payload = b"\xff made up"
    data.add(rating_messages=records(RATINGS, [(1, 2, 3.5, 4), malformed_payload]))
    with caplog.at_level(logging.INFO, "reeltally"):
        decode_ratings(spark, data.path)
        decode_audit(spark, data.path)
    assert "2 raw records, 1 decoded" in caplog.text
    assert "rating=3.5" in caplog.text and all(
        feed.schema in caplog.text for feed in FEEDS
    )
    quarantine_messages(spark, data.path, output_dir=output_dir)
    assert collect_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        ("ratings", 0, 1, "not_an_object", b"", malformed_payload)
    ]


@pytest.fixture
def connector(spark, monkeypatch):
    """Stub Spark's Kafka connector and capture the options passed to it."""
    captured_options = {}
    kafka_columns = [
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    ]
    empty_df = create_df(spark, RECORD_SCHEMA, []).toDF(*kafka_columns)
    for io_cls in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            io_cls,
            "options",
            lambda self, **options: captured_options.update(options) or self,
        )
    for reader_cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader_cls, "load", lambda self: empty_df)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: None)
    return captured_options


@pytest.mark.parametrize(
    ("method", "end"), [("read", {"endingOffsets": "latest"}), ("read_stream", {})]
)
def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss(
    spark, connector, method, end
):
    topic = open_topics(
        spark, f"kafka://{BROKERS}", {"tags": "labels"}, {"maxRecordsPerPartition": "9"}
    )[TAGS]
    assert getattr(topic, method)().schema == create_df(spark, RECORD_SCHEMA, []).schema
    assert connector == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "labels",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "9",
        **end,
    }


def test_kafka_send_sets_topic_and_returns_message_count(spark, connector):
    assert (
        open_topics(spark, f"kafka://{BROKERS}")[TAGS].send(
            create_messages_df(spark, 3)
        )
        == 3
    )
    assert connector == {"kafka.bootstrap.servers": BROKERS, "topic": "tags"}


def test_kafka_resumes_after_saved_offsets_and_reads_other_partitions_from_earliest(
    spark, connector
):
    open_topics(spark, f"kafka://{BROKERS}")[TAGS].read(after={1: 41})
    assert json.loads(connector["startingOffsets"]) == {
        "tags": {"0": -2, "1": 42, "2": -2}
    }


@pytest.mark.parametrize("key_field", ["userId", None])
def test_csv_files_and_line_tables_produce_same_messages(
    spark, data, tmp_path, key_field
):
    lines = ["7,8,x,9", "  ", "", '7,"a,b",12" single', "7"]
    data.add(
        **{
            table: make_line_rows(feed, "a.csv", lines)
            for feed, table in LINE_TABLES.items()
        }
    )
    for feed in FEEDS:
        (tmp_path / f"{feed.name}.csv").write_text(
            "\n".join([",".join(feed.wire_names), *lines])
        )
    messages_by_source = []
    for source_name, csv_folder in (("lines", None), ("files", str(tmp_path))):
        topics = open_topics(spark, str(tmp_path / source_name))
        publish_all_topics(
            spark, data.path, topics=topics, csv_folder=csv_folder, key_field=key_field
        )
        messages_by_source.append(
            [row[:3] for topic in topics.values() for row in collect_rows(topic.read())]
        )
    assert_same_rows(*messages_by_source)
    assert {
        key for key, _, topic_name in messages_by_source[0] if topic_name == "tags"
    } == ({b"7", b"  "} if key_field else {None})


def test_user_key_or_null_key_avoids_partition_skew_from_popular_movie(spark, data):
    data.add(
        rating_lines=make_line_rows(
            RATINGS, "a.csv", [f"{i % 50},1,4.0,9" for i in range(1_200)]
        )
    )
    messages = collect_rows(publish_with_chosen_key(spark, data.path))
    keyed_by_user, unkeyed = (
        [row[1:] for row in messages if row[0] == topic_name]
        for topic_name in ("ratings_by_user", "ratings_unkeyed")
    )
    user_ids = [str(i % 50) for i in range(1_200)]
    assert_same_rows(
        keyed_by_user,
        [
            (user_id, zlib.crc32(user_id.encode()) % 3, user_id, "1", "4.0", "9")
            for user_id in user_ids
        ],
    )
    assert_same_rows([row[2:] for row in unkeyed], [row[2:] for row in keyed_by_user])
    assert Counter(row[:2] for row in unkeyed) == {
        (None, partition): 400 for partition in range(3)
    }
