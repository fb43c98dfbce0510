"""Offset checkpoints that let a batch job resume reading its topics where the previous run stopped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.feeds import Feed
from reeltally.operators.joins import union_with_label
from reeltally.sources.tables import UpsertTable
from reeltally.sources.topics import Topic


class OffsetCheckpoint:
    """Tracks the last consumed offset per partition.

    Jobs advance the checkpoint as their final step, so records from an interrupted run are reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "feed string, msg_partition int, last_offset bigint"
        self._offsets = UpsertTable(spark, path, schema, ["feed", "msg_partition"])

    def next_run(self) -> int:
        """Return the id of the next run to commit offsets, starting at 1."""
        return max(self._offsets.next_version(), 1)

    def unread(self, feed: Feed, topic: Topic) -> DataFrame:
        # Safe to collect: there is only one committed offset per topic partition.
        committed_offsets = (
            self._offsets.read()
            .filter(F.col("feed") == feed.name)
            .drop("feed")
            .collect()
        )
        return topic.read(after=dict(committed_offsets))

    def advance(self, consumed: Mapping[Feed, DataFrame]) -> None:
        """Commit the highest consumed offset per partition. Rows must have ``msg_partition`` and ``msg_offset``."""
        offsets = {
            feed.name: df.select("msg_partition", "msg_offset")
            for feed, df in consumed.items()
        }
        by_partition = union_with_label("feed", offsets).groupBy(*self._offsets.keys)
        self._offsets.commit(
            by_partition.agg(F.max("msg_offset").alias("last_offset")), self.next_run()
        )
