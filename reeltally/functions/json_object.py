"""Column expressions for serializing and parsing flat JSON objects with string values."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that can appear verbatim in JSON: no quotes, backslashes, control characters or U+FFFD (from invalid UTF-8).
PLAIN_TEXT = r'[^"\\\x00-\x1f\ufffd]*+'

_CORRUPT_RECORD_COLUMN = "_malformed"
# Random member name that will not collide with any in a real message.
_END_SENTINEL = f"_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_HAS_BARE_DECIMAL = r":\s*+-?\d++[.eE]"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_BARE_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,}}\]])'
_TYPES_BY_FIRST_CHARACTER = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def serialize_object(fields: Column) -> Column:
    """Serialize a struct to UTF-8 JSON bytes, including null fields."""
    return F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def parse_object(value: Column, names: Sequence[str]) -> Column:
    """Parse the named members from a possibly malformed value. Read the result with :func:`parsed_members`."""
    text = value.cast("string")
    # Spark's parser repairs invalid UTF-8 and ignores content after the closing brace. To reject both, validate the
    # encoding first and wrap the value in an array, where it must be followed directly by a sentinel.
    wrapped_json = F.concat(
        F.lit('{"objects": ['),
        _quote_numbers(text),
        F.lit(f', {{"{_END_SENTINEL}": ""}}]}}'),
    )
    members_ddl = ", ".join(f"`{name}`: string" for name in (*names, _END_SENTINEL))
    schema = f"objects array<struct<{members_ddl}>>, {_CORRUPT_RECORD_COLUMN} string"
    return F.from_json(
        F.when(F.is_valid_utf8(text), wrapped_json), schema, _STRICT_JSON_OPTIONS
    )


def parsed_members(parsed: Column) -> Column:
    """Return the members as a struct of strings, or null if the value was not exactly one complete JSON object."""
    payload, sentinel = (F.get(parsed["objects"], position) for position in (0, 1))
    return F.when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull() & sentinel[_END_SENTINEL].isNotNull(),
        payload.dropFields(_END_SENTINEL),
    )


def member_texts(value: Column) -> Column:
    """Return a valid object's members in order, including duplicates, as structs of ``key`` and string ``value``."""
    return _entries(_quote_numbers(value.cast("string")))


def member_types(value: Column) -> Column:
    """Like :func:`member_texts`, but each ``value`` is the member's JSON type name."""

    def infer_member_type(member: Column) -> Column:
        first_char = F.substring(member["value"], 1, 1)
        cases = (
            F.when(first_char == char, type_name)
            for char, type_name in _TYPES_BY_FIRST_CHARACTER.items()
        )
        type_name = F.coalesce(
            F.when(first_char.isNull(), "null"), *cases, F.lit("number")
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("key"), type_name.alias("value")
        )

    # Prefix every string with "s" to distinguish it from a number or nested value with the same text.
    return F.transform(
        _entries(F.regexp_replace(value.cast("string"), f'"({_STRING[1:]})', '"s$1')),
        infer_member_type,
    )


def split_plain_object(value: Column, patterns: Mapping[str, str]) -> Column:
    """Split a plain object on quotes, or return null if it is not plain. Read the result with :func:`members_to_struct`.

    A plain object has exactly the given members, in order, each a string that matches its pattern. This fast path
    covers nearly all messages and takes about half the time of a full parse.
    """
    text = value.cast("string")
    members_pattern = ", ?+".join(
        f'"{name}": ?+"{pattern}"' for name, pattern in patterns.items()
    )
    return F.when(text.rlike(rf"\A\{{{members_pattern}\}}\z"), F.split(text, '"'))


def members_to_struct(tokens: Column, names: Sequence[str]) -> Column:
    """Build a struct of string members from the output of :func:`split_plain_object`."""
    return F.struct(
        *(
            F.get(tokens, 4 * position + 3).alias(name)
            for position, name in enumerate(names)
        )
    )


def _entries(text: Column) -> Column:
    return F.map_entries(F.from_json(text, "map<string, string>"))


def _quote_numbers(text: Column) -> Column:
    """Quote decimal literals so that the parser does not reformat ``10000009789.0`` as ``1.0000009789E10``."""
    return F.when(
        text.rlike(_HAS_BARE_DECIMAL),
        F.regexp_replace(text, _UP_TO_BARE_NUMBER, '$1"$2"'),
    ).otherwise(text)
