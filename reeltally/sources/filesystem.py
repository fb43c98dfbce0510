"""Hadoop file system helpers for directory operations that the DataFrame API does not provide."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

_COMPLETION_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a Parquet table and return the rows read back from it."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.options(**options).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_table` completed at this path, based on the ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{_COMPLETION_MARKER}")
