"""Streaming jobs that publish files to topics and ingest topics into tables."""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.feeds import MOVIES, TOPIC_PARTITIONS, Feed
from reeltally.operators.catalog import (
    SEND_ORDER,
    get_latest_records,
    deduplicate_movies,
)
from reeltally.operators.messages import (
    POSITION_COLUMNS,
    decode,
    encode,
    parse_csv_lines,
)
from reeltally.sources.tables import AppendTable, UpsertTable
from reeltally.sources.topics import Topic
from reeltally.streaming.consumer import Consumer
from reeltally.transfer import DecodeCounts, deliver, store_decoded


class LinePublisher(Consumer):
    """Publishes CSV lines as they arrive: exactly once to a folder topic, at least once to Kafka."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        topic: Topic,
        partitions: int = TOPIC_PARTITIONS,
    ) -> None:
        super().__init__(spark, folder)
        self.feed = feed
        self.topic = topic
        self.partitions = partitions
        self._query_id: Future[str] = Future()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # The query ID is stored in the checkpoint, so it uniquely identifies this publisher's sends across restarts.
        self._query_id = Future()
        query = super().start(*streams, every=every)
        self._query_id.set_result(query.id)
        return query

    def prepare(self, lines: DataFrame) -> DataFrame:
        return encode(parse_csv_lines(lines, self.feed), self.partitions)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        deliver(batch_df, self.topic, send_id=f"{self._query_id.result()}-{version}")

    def result(self) -> DataFrame:
        return self.topic.read()


class TopicIngest(Consumer):
    """Appends a topic's decoded records to a typed table. ``counts`` covers only the current run's batches."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        super().__init__(spark, folder)
        self.feed = feed
        self.table = AppendTable(
            spark,
            f"{folder}/table",
            f"msg_partition int, msg_offset bigint, {feed.schema}",
        )
        self.counts = DecodeCounts(0, 0)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*POSITION_COLUMNS, "msg_value")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        _, counts = store_decoded(
            batch_df,
            self.feed,
            lambda df: self.table.commit(df, version),
            keep=POSITION_COLUMNS,
        )
        self.counts += counts

    def result(self) -> DataFrame:
        return self.table.read()


class Deduplicator(Consumer):
    """Appends the first occurrence of each decoded row to a table, no matter how late its duplicates arrive.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines them
    map-side instead, and a row is new if all its occurrences so far arrived in the same batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        super().__init__(spark, folder)
        self.feed = feed
        self.table = AppendTable(spark, f"{folder}/table", feed.schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp. It is checkpointed, so it is unchanged on replay.
        decoded = decode(records, self.feed).withColumn(
            "batch_time", F.current_timestamp()
        )
        deduped = decoded.groupBy(*self.feed.columns).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        return deduped.filter("is_new")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.commit(batch_df, version)

    def result(self) -> DataFrame:
        return self.table.read()


class CatalogUpsert(Consumer):
    """Upserts one catalog row per movie. The latest record is kept in state, so an older one never overwrites it."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark,
            f"{folder}/catalog",
            f"{MOVIES.schema}, updated_at timestamp",
            ["movie_id"],
        )

    def seed(self, movies: DataFrame) -> None:
        """Initialize the catalog from stored movies if it does not exist yet."""
        if not self.table.versions():
            self.table.commit(
                deduplicate_movies(movies).withColumn("updated_at", F.lit(None)), 0
            )

    def prepare(self, records: DataFrame) -> DataFrame:
        return get_latest_records(
            decode(records, MOVIES, keep=SEND_ORDER)
        ).withColumnRenamed("msg_time", "updated_at")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.commit(batch_df, version)

    def result(self) -> DataFrame:
        return self.table.read()
