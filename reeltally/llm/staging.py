"""Intermediate tables that track their row count and clean up shuffle files after writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.sources.scratch import ScratchTable

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagedTable(ScratchTable):
    """A scratch table that records its row ``count``.

    Upstream shuffle files are never read again once the table is written, so shuffle cleanup is enabled for the
    write. A long job's disk usage is then bounded by its largest step rather than the sum of all steps.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            super().__init__(rows, count=F.count("*"), **metrics)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
        self.count: int = self.metrics["count"]

    @property
    def lookup(self) -> DataFrame:
        """Return the rows for a join, with a broadcast hint if the row count is small enough. Assumes narrow rows."""
        return F.broadcast(self.rows) if self.count <= MAX_BROADCAST_ROWS else self.rows
