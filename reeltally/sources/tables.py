"""Versioned Parquet tables that are updated incrementally, one batch at a time.

Each commit is a ``version=N`` directory. An interrupted job recomputes the same version from ``read(before=N)``
and overwrites it, so replaying a batch is idempotent. A batch writes only its own rows. Concurrent writers are
not supported.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.sources import filesystem

VERSIONS_PER_SNAPSHOT = 8
MAX_SCAN_RANGES = 128

_PARTS_PER_RANGE = 64
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_VERSION_PREFIX = "version="


class AppendTable:
    """An append-only table whose directory any Parquet reader can read. ``options`` are passed to the writer."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, **options: str
    ) -> None:
        self.options = options
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order. Only the most recent write can be incomplete."""
        names = filesystem.list_child_names(self.spark, self.path)
        versions = sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )
        versions = [
            version for version in versions if before is None or version < before
        ]
        while versions and not filesystem.is_complete(
            self.spark, self._folder(versions[-1])
        ):
            versions.pop()
        return versions

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def commit(self, rows: DataFrame, version: int) -> DataFrame:
        """Write a new version or overwrite the latest one, and return its rows as stored."""
        if version < self.next_version() - 1:
            raise ValueError(
                f"{self.path} is past version {version}; does the checkpoint belong to this table?"
            )
        filesystem.write_table(
            rows.to(self.schema), self._folder(version), **self.options
        )
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``."""
        return self.read_versions(self.versions(before)).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows written by the given versions, including a ``version`` column."""
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            return self.spark.read.schema(schema).parquet().limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"


class _KeyedTable(AppendTable, ABC):
    """A merge-on-read table whose versions are combined by key.

    Compaction is tiered: every few versions are merged into a snapshot, every few snapshots into a larger one, and
    so on. Read and write amplification therefore grow only logarithmically with the number of versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options: str,
    ) -> None:
        super().__init__(spark, f"{path}/changes", schema, **options)
        self.keys = list(keys)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema, **options)

    def commit(self, rows: DataFrame, version: int) -> DataFrame:
        committed_df = super().commit(self._arrange(rows), version)
        # A retry may overwrite the latest version with different rows, so snapshots end at the previous version.
        if (
            span := _snapshot_span(version - 1)
        ) > 1 and version - 1 not in self._snapshots.versions():
            self._snapshots.commit(
                self._arrange(self._merge(*self._pieces(version, version - span))),
                version - 1,
            )
        return committed_df

    def read(self, before: int | None = None) -> DataFrame:
        return self._merge(*self._pieces(before))

    def _pieces(
        self, before: int | None, first: int = 0
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return ``(base, changes)`` for the versions in ``[first, before)``.

        ``base`` is the oldest snapshot or version. ``changes`` is the union of the later ones, including their
        ``version`` column, or None if there are none.
        """
        snapshot_versions = set(self._snapshots.versions(before))
        min_covered_version = None
        dfs = []
        for version in reversed(self.versions(before)):
            if version >= first and (
                min_covered_version is None or version < min_covered_version
            ):
                has_snapshot = version in snapshot_versions
                dfs.append(
                    (self._snapshots if has_snapshot else self).read_versions([version])
                )
                min_covered_version = (
                    version + 1 - (_snapshot_span(version) if has_snapshot else 1)
                )
        base = dfs.pop() if dfs else self.read_versions([])
        return base.drop("version"), (
            reduce(lambda acc, df: acc.union(df), dfs) if dfs else None
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Return the rows in storage order. Subclasses can override this to sort before writing."""
        return rows

    @abstractmethod
    def _merge(self, base: DataFrame, changes: DataFrame | None) -> DataFrame:
        """Return ``base`` with ``changes`` applied."""


class UpsertTable(_KeyedTable):
    """A table where each version replaces all existing rows for its keys. Keys must not be null."""

    def _merge(self, base: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return base
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        latest_changes = changes.withColumn("age", version_rank).filter(
            F.col("age") == 1
        )
        return latest_changes.select(*self.schema.names).unionByName(
            base.join(changes, self.keys, "left_anti")
        )


class TotalsTable(_KeyedTable):
    """A table where each version adds deltas to per-key totals. Merging drops keys whose totals are all 0."""

    def _merge(self, base: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return base
        measure_columns = [name for name in self.schema.names if name not in self.keys]
        grouped = base.unionByName(changes.drop("version")).groupBy(*self.keys)
        totals = grouped.agg(*(F.sum(name).alias(name) for name in measure_columns))
        return totals.filter(
            " OR ".join(f"{name} != 0" for name in measure_columns)
        ).select(*self.schema.names)


class BucketedTotalsTable(TotalsTable):
    """A totals table sorted by bucket ID (``part``), so a batch can skip the buckets it does not affect."""

    def __init__(self, spark: SparkSession, path: str, keys: str, numbers: str) -> None:
        keys = f"part bigint, {keys}"
        super().__init__(
            spark,
            path,
            f"{keys}, {numbers}",
            StructType.fromDDL(keys).names,
            **_SMALL_PAGE_OPTIONS,
        )

    def read_parts(self, buckets_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read each bucket (``part``) in ``buckets_df`` in full. Buckets between them may also be returned."""
        bucket_filter = _build_range_filter(buckets_df)
        base, changes = self._pieces(before)
        return self._merge(
            base.filter(bucket_filter), changes and changes.filter(bucket_filter)
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("part")


def _snapshot_span(last_version: int) -> int:
    """Return the number of versions covered by the snapshot ending at ``last_version``, or 1 if none ends there."""
    span = 1
    while last_version > 0 and (last_version + 1) % (span * VERSIONS_PER_SNAPSHOT) == 0:
        span *= VERSIONS_PER_SNAPSHOT
    return span


def _build_range_filter(buckets_df: DataFrame) -> Column:
    """Build a predicate on ``part`` for Parquet page skipping, using a few ranges that exclude the widest gaps."""
    # Bucket IDs come from a fixed range, which bounds the number of rows collected to the driver.
    bounds_df = buckets_df.groupBy(F.floor(F.col("part") / _PARTS_PER_RANGE)).agg(
        F.min("part"), F.max("part")
    )
    ranges = sorted((lo, hi) for _, lo, hi in bounds_df.collect())
    if not ranges:
        return F.lit(False)
    gaps = sorted(
        ((hi, lo) for (_, hi), (lo, _) in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    gap_bounds = [
        bound
        for hi, lo in gaps[: MAX_SCAN_RANGES - 1]
        if lo - hi > _PARTS_PER_RANGE
        for bound in (hi, lo)
    ]
    scan_bounds = sorted([ranges[0][0], *gap_bounds, ranges[-1][1]])
    scan_ranges = zip(scan_bounds[::2], scan_bounds[1::2], strict=True)
    return F.expr(
        " OR ".join(f"(part >= {lo}L AND part <= {hi}L)" for lo, hi in scan_ranges)
    )
