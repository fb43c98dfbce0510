"""A bipartite graph whose edges are partitioned and cached once for iterative message passing.

Each step joins one value per node to its edges and aggregates at the opposite endpoint. The edges are much larger
than the values, so only the values are shuffled, to a copy of the edges that is partitioned and sorted by that node
column. Hubs (nodes with too many edges for one task) are salted into shards in that copy.

If the measured size of one side is small enough, its values are broadcast to the other side's copy instead.
A single cached copy then serves both directions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently
from reeltally.sources.scratch import ScratchTable

MAX_BROADCAST_BYTES = 8 * 2**20
MIN_LINKS_PER_TASK = 50_000

# Estimated broadcast size per node, excluding its id: a few numeric values.
_VALUE_BYTES = 40


class BipartiteGraph:
    """A graph over a materialized edge table with the non-null node columns ``first`` and ``second``.

    Use it as a context manager, which unpersists the cached copies on exit. Partitions lost with an executor
    are recomputed from the table.
    """

    def __init__(self, links: DataFrame, first: str, second: str) -> None:
        self._sides = map_concurrently(
            links.sparkSession, (first, second), lambda node_col: _Side(links, node_col)
        )
        self._smaller, self._larger = sorted(
            self._sides.values(), key=lambda side: side.value_bytes
        )
        self.link_count = self._larger.link_count

    def __enter__(self) -> BipartiteGraph:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for side in self._sides.values():
            side.release()

    def degrees(self, node_col: str) -> DataFrame:
        """Return each node in ``node_col`` with its degree as ``link_count``."""
        return self._sides[node_col].degrees

    def send(self, values: DataFrame, node_col: str) -> DataFrame:
        """Inner-join the edges to ``values``, which must have one row per node and only a few numeric columns."""
        side = self._sides[node_col]
        if side is self._smaller and side.value_bytes <= MAX_BROADCAST_BYTES:
            return self._larger.layout().join(F.broadcast(values), node_col)
        return side.join(values)


class _Side:
    """One side of the graph: its nodes, and the edges partitioned by them."""

    def __init__(self, links: DataFrame, node_col: str) -> None:
        degrees = ScratchTable(
            links.groupBy(node_col).agg(F.count("*").alias("link_count")),
            links=F.zeroifnull(F.sum("link_count")),
            most=F.zeroifnull(F.max("link_count")),
            value_bytes=F.zeroifnull(
                F.sum(F.octet_length(F.col(node_col).cast("string")) + _VALUE_BYTES)
            ),
        )
        self.degrees = degrees.rows
        self.link_count: int = degrees.metrics["links"]
        self.value_bytes: int = degrees.metrics["value_bytes"]

        max_tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = min(max_tasks, self.link_count // MIN_LINKS_PER_TASK + 1)
        # A shard is half the average partition size, so there are fewer than two hubs per task.
        shard_size = math.ceil((self.link_count + 1) / (2 * self._tasks))
        shard_counts = self.degrees.select(
            node_col, F.ceil(F.col("link_count") / shard_size).alias("_shards")
        )
        self._hubs = (
            shard_counts.filter(F.col("_shards") > 1)
            if degrees.metrics["most"] > shard_size
            else None
        )
        self._keys = [node_col] if self._hubs is None else [node_col, "_shard"]
        self._links = links
        self._layout: DataFrame | None = None

    def layout(self) -> DataFrame:
        if self._layout is None:
            edge_shard = F.pmod(F.xxhash64(*self._links.columns), "_shards")
            self._layout = (
                self._partition(self._links, edge_shard)
                .sortWithinPartitions(*self._keys)
                .persist()
            )
            # The planner only uses a cache's partitioning once the cache is materialized.
            self._layout.count()
        return self._layout

    def join(self, values: DataFrame) -> DataFrame:
        all_shards = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        return self.layout().join(
            self._partition(values, all_shards).hint("merge"), self._keys
        )

    def release(self) -> None:
        if self._layout is not None:
            self._layout.unpersist()

    def _partition(self, rows: DataFrame, shard: Column) -> DataFrame:
        if self._hubs is not None:
            with_shard_counts = rows.join(
                F.broadcast(self._hubs), self._keys[0], "left"
            ).fillna(1, "_shards")
            rows = with_shard_counts.withColumn("_shard", shard).drop("_shards")
        return rows.repartition(self._tasks, *self._keys)
