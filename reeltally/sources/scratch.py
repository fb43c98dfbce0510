"""Intermediate tables stored in the shared directory configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss and truncates lineage. It also gives the planner accurate size
statistics, so downstream joins broadcast it only if it is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reeltally.sources import filesystem

Table = TypeVar("Table", bound="ScratchTable")

_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/reeltally/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of output ``name`` under ``output_dir``, which defaults to a new scratch directory."""
    return f"{output_dir or new_scratch_path(spark, 'output')}/{name}"


class ScratchTable:
    """A temporary table, deleted on :meth:`discard`, at the end of its :func:`scratch_scope` or at process exit.

    The aggregates passed as ``metrics`` are observed during the write, without an extra pass over the data.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        path = new_scratch_path(rows.sparkSession, "scratch")
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        self.rows = filesystem.write_table(rows, path)
        self.metrics: dict[str, Any] = observation.get if metrics else {}
        self._filesystem, self._location = filesystem.resolve_path(
            rows.sparkSession, path
        )
        self._filesystem.deleteOnExit(self._location)
        if scope := _active_scope.get():
            scope.tables.append(self)

    def replace(self, rows: DataFrame, **metrics: Column) -> ScratchTable:
        """Write the next iteration's table, then discard this one. ``rows`` may be derived from this table."""
        next_table = ScratchTable(rows, **metrics)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete the table's files. Call only once nothing will read ``rows`` again."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


class ScratchScope:
    """Tracks the scratch tables created within a :func:`scratch_scope`."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.tables: list[ScratchTable] = []
        self._outer = outer

    def keep(self, table: Table) -> Table:
        """Exclude a table from this scope's cleanup and move it to the enclosing scope, if any."""
        self.tables.remove(table)
        if self._outer:
            self._outer.tables.append(table)
        return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Discard this scope's scratch tables on exit. Can also decorate a function that writes out its result."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for table in scope.tables:
            table.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table so they can be reused without recomputation."""
    return ScratchTable(rows).rows


def iterate(
    step: Callable[[DataFrame], DataFrame], initial_df: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, materializing each result to truncate lineage."""
    table = ScratchTable(initial_df)
    for _ in range(iterations):
        table = table.replace(step(table.rows))
    return table.rows
