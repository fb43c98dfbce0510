"""Encode CSV lines or typed rows as keyed JSON messages, and decode messages into typed rows.

The intermediate format is the struct column ``fields``, which holds each field as a string under its wire name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.feeds import KEY_FIELD, TOPIC_PARTITIONS, Feed
from reeltally.functions import csv_record, json_object, numbers

POSITION_COLUMNS = ("msg_partition", "msg_offset")

_CONVERSIONS = {
    "bigint": numbers.to_integer,
    "double": numbers.to_decimal,
    "string": lambda text: text,
}
_PLAIN_VALUE_PATTERNS = {
    "bigint": numbers.PLAIN_INTEGER,
    "double": numbers.PLAIN_DECIMAL,
    "string": json_object.PLAIN_TEXT,
}
_NUMERIC_TEXT_COLUMNS = {
    "userId": "user_id_text",
    "movieId": "movie_id_text",
    "rating": "rating_text",
    "timestamp": "timestamp_text",
}


def parse_csv_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse CSV lines into a ``fields`` column, skipping file headers and empty lines."""
    data_lines = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    return _add_columns_in_order(data_lines, _csv_parse_steps(feed)).select(
        *lines.columns, "fields"
    )


def add_string_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``fields`` column with the typed columns cast to strings. The values round-trip without loss."""
    string_cols = (
        F.col(field.column).cast("string").alias(field.wire_name)
        for field in feed.fields
    )
    return df.withColumn("fields", F.struct(*string_cols))


def parse_json_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse topic records into a ``fields`` column, which is null if the value is not a complete JSON object."""
    return _add_columns_in_order(records, _json_parse_steps(feed)).select(
        *records.columns, "fields"
    )


def partition_for_key(key: Column, partitions: Column | int) -> Column:
    """Return the key's partition: its CRC-32 modulo the partition count, or 0 for a null key."""
    return F.coalesce(F.crc32(key) % partitions, F.lit(0)).cast("int")


def encode(
    df: DataFrame, partitions: int = TOPIC_PARTITIONS, key_field: str | None = KEY_FIELD
) -> DataFrame:
    """Serialize each row's ``fields`` as a message, without trimming, converting or validating values.

    If ``key_field`` is not one of the fields, messages get a null key and are partitioned round-robin.
    """
    if key_field in df.schema["fields"].dataType.names:
        key = F.col("fields")[key_field].cast("binary")
        partition = partition_for_key(key, partitions)
    else:
        key = F.lit(None).cast("binary")
        partition = (F.monotonically_increasing_id() % partitions).cast("int")
    value = json_object.serialize_object(F.col("fields"))
    return df.select(
        key.alias("msg_key"), value.alias("msg_value"), partition.alias("msg_partition")
    )


def convert_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Add typed columns from ``fields``, and a rejection ``reason`` for rows missing a required value."""
    return _select_typed_columns(
        _add_columns_in_order(df, {"_values": _clean_and_convert_values(feed)}),
        df.columns,
        _missing_value_reason(feed),
        feed,
    )


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Add typed columns to every topic record, and a rejection ``reason`` for invalid records."""
    parsed = _add_columns_in_order(
        records, _json_parse_steps(feed) | {"_values": _convert_record_values(feed)}
    )
    return _select_typed_columns(
        parsed,
        records.columns,
        F.coalesce("_unreadable", _missing_value_reason(feed)),
        feed,
    )


def is_valid() -> Column:
    """Return a predicate matching valid rows from :func:`convert_fields` or :func:`validate_records`."""
    return F.col("reason").isNull()


def decode(records: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Decode valid topic records, batch or streaming, returning the ``keep`` columns and then the typed columns."""
    return (
        validate_records(records, feed).filter(is_valid()).select(*keep, *feed.columns)
    )


def format_as_text(records: DataFrame, feed: Feed) -> DataFrame:
    """Format records for display, with the key, value and every field as raw strings."""
    string_cols = (
        F.col("fields")[name].alias(_NUMERIC_TEXT_COLUMNS.get(name, name))
        for name in feed.wire_names
    )
    return parse_json_records(records, feed).select(
        F.col("msg_key").cast("string"),
        "msg_partition",
        F.col("msg_value").cast("string"),
        *string_cols,
    )


def _add_columns_in_order(df: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """Add columns sequentially so that each is evaluated once, however often later columns reference it."""
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    return df


def _select_typed_columns(
    df: DataFrame, passthrough_cols: Sequence[str], reason: Column, feed: Feed
) -> DataFrame:
    # Unpack with a generator: with a plain projection, Catalyst would inline the parsing into every filter on the values.
    unpacked = df.select(*passthrough_cols, F.inline(F.array("_values")))
    return unpacked.select(*passthrough_cols, *feed.columns, reason.alias("reason"))


# The expressions below are cached because they take thousands of JVM calls to build and depend only on the feed.


@cache
def _csv_parse_steps(feed: Feed) -> dict[str, Column]:
    return {
        "_pieces": csv_record.split_record(F.col("line_text")),
        "fields": csv_record.fields_to_struct(F.col("_pieces"), feed.wire_names),
    }


@cache
def _json_parse_steps(feed: Feed) -> dict[str, Column]:
    value = F.col("msg_value")
    tokens = F.col("_pieces")
    patterns = {
        field.wire_name: _PLAIN_VALUE_PATTERNS[field.type] for field in feed.fields
    }
    return {
        "_pieces": json_object.split_plain_object(value, patterns),
        "_plain_fields": F.when(
            tokens.isNotNull(), json_object.members_to_struct(tokens, feed.wire_names)
        ),
        "_other_value": F.when(tokens.isNull(), value),
        "_parsed": json_object.parse_object(F.col("_other_value"), feed.wire_names),
        "fields": F.coalesce(
            "_plain_fields", json_object.parsed_members(F.col("_parsed"))
        ),
    }


@cache
def _convert_record_values(feed: Feed) -> Column:
    fields = F.col("fields")
    plain_fields = F.col("_plain_fields")
    casts = (
        plain_fields[field.wire_name].cast(field.type).alias(field.column)
        for field in feed.fields
    )
    plain_values = F.struct(*casts, F.lit(None).cast("string").alias("_unreadable"))
    parse_error = F.when(
        fields.isNull(),
        F.when(F.length("_other_value") > 0, "not_an_object").otherwise("no_value"),
    )
    cleaned_values = _clean_and_convert_values(feed).withField(
        "_unreadable", parse_error
    )
    return F.when(plain_fields.isNull(), cleaned_values).otherwise(plain_values)


@cache
def _clean_and_convert_values(feed: Feed) -> Column:
    fields = F.col("fields")
    return F.struct(
        *(
            _CONVERSIONS[field.type](fields[field.wire_name]).alias(field.column)
            for field in feed.fields
        )
    )


@cache
def _missing_value_reason(feed: Feed) -> Column:
    required_fields = (field for field in feed.fields if field.reject_reason)
    return F.coalesce(
        *(
            F.when(F.col(field.column).isNull(), field.reject_reason)
            for field in required_fields
        )
    )
