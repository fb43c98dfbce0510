"""Base class and query lifecycle helpers for streaming jobs. Each job keeps its checkpoint and tables in one folder.

Late records are always processed, so no job sets a watermark. State is stored in RocksDB or Parquet tables, never
on the heap. Spark replays an interrupted micro-batch with the same batch ID, and that ID determines the table
version it writes, which gives exactly-once semantics.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


class Consumer(ABC):
    """Base class for streaming jobs. Restarting with the same ``folder`` resumes from the checkpoint.

    Table version 0 is reserved for seed data; micro-batches write versions 1 and up.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from its input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of :meth:`prepare` output. Must be idempotent for a given version."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all records processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as '1 minute', or process available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1))
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _apply_state_store_defaults(self.spark):
            return writer.start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """:meth:`start` the job, wait for it to terminate, and return its :meth:`result`."""
        await_all([self.start(*streams, every=every)])
        return self.result()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config when it starts."""
    with _query_start_lock:
        uses_rocksdb = (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            == _ROCKSDB_PROVIDER
        )
        unset_keys = [
            key
            for key in _STATE_STORE_DEFAULTS
            if uses_rocksdb and spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
