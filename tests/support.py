"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import Feed
from reeltally.plans.plain_sql import prepend_shared_views, plain_sql
from reeltally.sources.inputs import (
    LINE_SCHEMA,
    LINE_TABLES,
    MESSAGE_TABLES,
    STORED_TABLES,
)
from reeltally.sources.topics import RECORD_SCHEMA

SENT_AT = datetime(2023, 9, 1, 23, 30, tzinfo=timezone.utc)

SCHEMAS = {
    **{name: feed.schema for feed, name in STORED_TABLES.items()},
    **dict.fromkeys(MESSAGE_TABLES.values(), RECORD_SCHEMA),
    **dict.fromkeys(LINE_TABLES.values(), LINE_SCHEMA),
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def encode_message(feed: Feed, row: Sequence) -> bytes:
    """Serialize a row as the JSON payload a producer would send."""
    string_values = (
        None if value is None else str(value).replace("inf", "Infinity")
        for value in row
    )
    return json.dumps(dict(zip(feed.wire_names, string_values, strict=True))).encode()


def records(
    feed: Feed,
    values: Iterable[tuple | bytes | None],
    first_offset: int = 0,
    partition: int = 0,
) -> list:
    """Build topic records with consecutive offsets. Tuples are JSON-encoded; other values pass through unchanged."""
    payloads = (
        encode_message(feed, value) if isinstance(value, tuple) else value
        for value in values
    )
    return [
        (b"", value, feed.name, partition, offset, SENT_AT, 0)
        for offset, value in enumerate(payloads, first_offset)
    ]


def make_line_rows(feed: Feed, file_name: str, lines: Iterable[str]) -> list:
    return [
        (file_name, line_number, text)
        for line_number, text in enumerate([",".join(feed.wire_names), *lines], 1)
    ]


class DataFolder:
    """A directory of Parquet input tables for jobs, also queryable through DuckDB."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)

    def add(self, **tables: pa.Table | Iterable[Sequence]) -> None:
        """Append one Parquet file to each given table."""
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = (
                rows if isinstance(rows, pa.Table) else arrow_table(SCHEMAS[name], rows)
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )

    def sql(self, query: str) -> list[tuple]:
        """Run a query in DuckDB and return its rows. The query may reference the shared views."""
        return collect_rows(self._run(prepend_shared_views(query)))

    def expected(self, job: Callable) -> pa.Table:
        return self._run(plain_sql(job))

    def _run(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                table_path = Path(self.path, f"{name}.parquet")
                connection.read_parquet(
                    str(table_path / "*.parquet" if table_path.is_dir() else table_path)
                ).create_view(name)
            return connection.sql(statement).to_arrow_table()


def collect_rows(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, converting timestamp columns to naive UTC datetimes."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = (
            (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in rows.columns
        )
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a small tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_plain_sql(
    result_df: DataFrame, job: Callable, data: DataFolder
) -> None:
    expected = data.expected(job)
    assert (
        result_df.columns == expected.column_names
    ), f"{result_df.columns} is not {expected.column_names}"
    assert_same_rows(result_df, expected)


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(first: Any, second: Any) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def read_csv_files(directory: str) -> list[list[list[str]]]:
    """Return the records of each CSV file in a directory, ordered by file name."""
    files = sorted(Path(directory).glob("*.csv"))
    return [
        list(csv.reader(io.StringIO(file.read_bytes().decode(), newline="")))
        for file in files
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its file scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
