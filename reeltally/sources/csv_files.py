"""Read and write UTF-8 CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.feeds import Feed
from reeltally.functions.csv_record import (
    header_positions,
    fields_to_struct,
    split_record,
)
from reeltally.sources.csv_records import get_first_records, read_records

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    order: Sequence[Column | str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Overwrite a directory with the DataFrame as CSV and return the rows read back from it.

    Nulls are written as empty fields and empty strings as two quotes. With ``order``, rows are sorted across the
    files in file name order. ``single_file`` writes through one task, so use it only for small results.
    """
    if single_file:
        df = df.repartition(1)
    if order:
        df = df.sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Losslessly read a directory written by :func:`write_csv`."""
    # Spark reads a quoted empty string as null unless nullValue is set to a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def write_feed_files(df: DataFrame, base_dir: str, feed: Feed) -> DataFrame:
    """Write a feed's typed rows as CSV files for publishing and return the rows read back from them."""
    return write_csv(
        df.select(*feed.columns).toDF(*feed.wire_names), _feed_path(base_dir, feed)
    ).toDF(*feed.columns)


def read_feed_files(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's file or directory, such as ``tags.csv``, into a ``fields`` struct of raw strings.

    Fields are resolved from each file's header and parsed the same way as in the raw line tables. Empty fields become
    empty strings, missing fields become null and extra fields are ignored. Large files are split across tasks.
    """
    records = read_records(spark, _feed_path(base_dir, feed))
    positions = header_positions(F.col("record"), feed.wire_names).alias("positions")
    # Safe to broadcast: one small row per file is less than the file metadata Spark already keeps for a scan.
    headers = F.broadcast(
        get_first_records(records).select(
            "file", F.col("position").alias("header"), positions
        )
    )
    data_records = records.join(headers, "file").filter(
        F.col("position") != F.col("header")
    )
    tokenized = data_records.withColumn("pieces", split_record(F.col("record")))
    return tokenized.select(
        fields_to_struct(F.col("pieces"), feed.wire_names, F.col("positions")).alias(
            "fields"
        )
    )


def _feed_path(base_dir: str, feed: Feed) -> str:
    return f"{base_dir}/{feed.name}.csv"
