"""Topics backed by Kafka, or by Parquet directories when no broker is available."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reeltally.feeds import FEEDS, TOPIC_PARTITIONS, Feed
from reeltally.sources import filesystem
from reeltally.sources.scratch import ScratchTable, new_scratch_path, scratch_scope

KAFKA_SCHEME = "kafka://"

RECORD_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp, msg_time_type int"
)

# Maps Kafka connector column names to RECORD_SCHEMA column names.
_RECORD_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}

# maxRecordsPerPartition splits partitions into offset ranges, so a skewed partition is read by many tasks.
_KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxRecordsPerPartition": "2000000",
}
_KAFKA_EARLIEST_OFFSET = -2

_SEGMENT_PATTERN = re.compile(r"segment-(?P<first_offset>\d{19})-(?P<send_id>.+)")

# Maps partition to offset. Partitions may be omitted.
Offsets = Mapping[int, int]


class Topic(Protocol):
    """An append-only log of records that conform to ``RECORD_SCHEMA``."""

    name: str

    def read(self, after: Offsets | None = None) -> DataFrame:
        """Read from the earliest offsets, or from ``after`` (exclusive), to the latest. Missing offsets are skipped."""

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream."""

    def send(self, messages: DataFrame, send_id: str | None = None) -> int:
        """Append ``msg_key`` and ``msg_value`` to ``msg_partition``; return the number of messages."""


Topics = Mapping[Feed, Topic]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector. ``options`` are connector options, such as ``minPartitions``.

    To seek, the connector requires a starting offset for each of the topic's ``partitions``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = TOPIC_PARTITIONS

    def read(self, after: Offsets | None = None) -> DataFrame:
        options = self._reading(endingOffsets="latest")
        if after:
            offsets = {partition: offset + 1 for partition, offset in after.items()}
            offsets = (
                dict.fromkeys(
                    range(max(self.partitions, max(after))), _KAFKA_EARLIEST_OFFSET
                )
                | offsets
            )
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return (
            self.spark.read.format("kafka")
            .options(**options)
            .load()
            .withColumnsRenamed(_RECORD_COLUMNS)
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self._reading())
        return reader.load().withColumnsRenamed(_RECORD_COLUMNS)

    @scratch_scope()
    def send(self, messages: DataFrame, send_id: str | None = None) -> int:
        """Deliver at least once. The connector is not transactional, so ``send_id`` cannot deduplicate retries."""
        records = messages.select(
            *(
                F.col(f"msg_{name}").alias(name)
                for name in ("key", "value", "partition")
            )
        )
        # The Kafka write does not report observed metrics, so count the messages while staging them.
        staging_table = ScratchTable(records, count=F.count("*"))
        staging_table.rows.write.format("kafka").options(
            **self._connecting(topic=self.name)
        ).mode("append").save()
        return staging_table.metrics["count"]

    def _reading(self, **defaults: str) -> dict[str, str]:
        return self._connecting(subscribe=self.name, **_KAFKA_READ_OPTIONS, **defaults)

    def _connecting(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer topic stored as Parquet. Each send adds a segment directory named after its base offset.

    ``options``, such as ``maxBytesPerTrigger``, are passed to the stream reader.
    """

    spark: SparkSession
    path: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, after: Offsets | None = None) -> DataFrame:
        records = (
            self.spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )
        if not after:
            return records
        filters = (
            f"(msg_partition != {partition} OR msg_offset > {offset}L)"
            for partition, offset in after.items()
        )
        return records.filter(" AND ".join(filters))

    def read_stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, RECORD_SCHEMA, self.options)

    def send(self, messages: DataFrame, send_id: str | None = None) -> int:
        """Deliver exactly once. Repeating an already delivered ``send_id`` is a no-op.

        Each task assigns its own offsets, which avoids shuffling a whole topic partition to a single task. Offsets
        therefore increase across sends but are not consecutive.
        """
        send_id = send_id or uuid.uuid4().hex
        if self._last_segment(send_id):
            return 0
        first_offset = self._next_offset()
        records = messages.select(
            "msg_key",
            "msg_value",
            F.lit(self.name).alias("topic"),
            "msg_partition",
            (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.lit(0).alias("msg_time_type"),
        )
        observation = Observation()
        segment_path = f"{self.path}/segment-{first_offset:019d}-{send_id}"
        filesystem.write_table(
            records.observe(observation, F.count("*").alias("count")), segment_path
        )
        return observation.get["count"]

    def _last_segment(self, send_id: str | None = None) -> re.Match[str] | None:
        """Return the parsed name of the latest committed segment, if any, optionally filtered by ``send_id``."""
        for name in sorted(
            filesystem.list_child_names(self.spark, self.path), reverse=True
        ):
            segment = _SEGMENT_PATTERN.fullmatch(name)
            is_match = segment and send_id in (None, segment["send_id"])
            if is_match and filesystem.is_complete(self.spark, f"{self.path}/{name}"):
                return segment
        return None

    def _next_offset(self) -> int:
        if not filesystem.exists(self.spark, self.path):
            return 0
        segment = self._last_segment()
        topic_to_scan = (
            replace(self, path=f"{self.path}/{segment[0]}") if segment else self
        )
        base_offset = F.lit(int(segment["first_offset"]) if segment else -1)
        return (
            topic_to_scan.read()
            .agg(F.greatest(F.max("msg_offset"), base_offset))
            .first()[0]
            + 1
        )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream a single Parquet file, or the files that arrive in a directory and its subdirectories."""
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    path_glob = re.sub(r"(\w)/*$", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(path_glob)
    )


def open_topics(
    spark: SparkSession,
    location: str,
    topic_names: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> Topics:
    """Open the three feed topics at ``kafka://host:port[,host:port]`` or in a directory.

    Each topic is named after its feed unless ``topic_names`` has an override for that feed name.
    """

    def open_topic(name: str) -> Topic:
        if location.startswith(KAFKA_SCHEME):
            return KafkaTopic(
                spark,
                location.removeprefix(KAFKA_SCHEME),
                name,
                options or {},
                partitions,
            )
        return FolderTopic(spark, f"{location}/{name}", name, options or {})

    return {
        feed: open_topic((topic_names or {}).get(feed.name, feed.name))
        for feed in FEEDS
    }


def create_scratch_topics(spark: SparkSession) -> Topics:
    """Create the three feed topics in a new scratch directory for this run."""
    return open_topics(spark, new_scratch_path(spark, "topics"))
