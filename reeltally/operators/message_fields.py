"""Detect and repair schema drift by reading all JSON fields of a message, including undeclared ones."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.feeds import KEY_FIELD, Feed
from reeltally.functions.json_object import member_texts, member_types
from reeltally.operators.messages import parse_json_records

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"


def profile_json_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Count a topic's JSON objects by ``field_name`` and ``json_type``, with first and last message timestamps."""
    parsed = parse_json_records(records, feed).filter(F.col("fields").isNotNull())
    time_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    # Nearly all records share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        parsed.withColumns(
            {"first_seen": F.col("msg_time"), "last_seen": F.col("msg_time")}
        )
        .groupBy(member_types(F.col("msg_value")).alias("members"))
        .agg(F.count("*").alias("records"), *time_aggs)
    )
    defaults = (
        F.struct(F.lit(name).alias("key"), F.lit("missing").alias("value"))
        for name in feed.wire_names
    )
    by_precedence = schema_counts.withColumn(
        "members", F.concat(F.reverse("members"), F.array(*defaults))
    )
    exploded = by_precedence.withColumn(
        "field_name", F.explode(F.array_distinct("members.key"))
    )
    json_type = F.element_at(
        "members.value",
        F.array_position("members.key", F.col("field_name")).cast("int"),
    )
    is_declared = F.col("field_name").isin(feed.wire_names)
    by_field = exploded.groupBy(
        "field_name", json_type.alias("json_type"), is_declared.alias("is_declared")
    )
    return by_field.agg(F.sum("records").alias("record_count"), *time_aggs)


def repair_json_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``fields`` column parsed with three repairs; null if the value is still not a JSON object.

    A single-object array is unwrapped. A missing field is read from the last member whose name differs only in
    ASCII case. A non-empty object without a movie id takes it from the message key.
    """
    text = F.col("msg_value").cast("string")
    unwrapped = F.when(
        F.is_valid_utf8(text), F.regexp_replace(text, _JSON_ARRAY_PATTERN, "$1")
    ).cast("binary")
    parsed = parse_json_records(
        records.withColumns({"sent_value": F.col("msg_value"), "msg_value": unwrapped}),
        feed,
    )
    with_members = parsed.withColumn(
        "members", F.when(F.col("fields").isNotNull(), member_texts(F.col("msg_value")))
    )

    def ascii_lower(name: Column) -> Column:
        return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)

    def resolve_field(name: str) -> Column:
        exact_matches = F.filter("members", lambda member: member["key"] == name)
        case_insensitive_matches = F.filter(
            "members", lambda member: ascii_lower(member["key"]) == name.lower()
        )
        value = F.try_element_at(
            F.concat(case_insensitive_matches, exact_matches), F.lit(-1)
        )["value"]
        return (
            F.coalesce(value, F.col("msg_key").cast("string"))
            if name == KEY_FIELD
            else value
        ).alias(name)

    fields = F.when(
        F.size("members") > 0, F.struct(*map(resolve_field, feed.wire_names))
    )
    return with_members.withColumns(
        {"fields": fields, "msg_value": F.col("sent_value")}
    ).select(*records.columns, "fields")
