"""Column expressions for parsing a single RFC 4180 CSV record.

``from_csv`` reads both empty and missing fields as null. This module distinguishes them, because an empty tag is
valid while a missing tag causes the record to be rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = f'{_UNCLOSED_QUOTED_FIELD}"'
_COMMA_AND_FIELD = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"


def split_record(record: Column) -> Column:
    """Split a record into an array of raw fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD)
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def fields_to_struct(
    fields: Column, names: Sequence[str], positions: Column | None = None
) -> Column:
    """Build a struct of unquoted fields, taken in order or by the ``positions`` array. Missing fields are null."""
    indices = (
        index if positions is None else positions[index] for index in range(len(names))
    )
    return F.struct(
        *(
            _unquote(F.get(fields, index)).alias(name)
            for index, name in zip(indices, names, strict=True)
        )
    )


def header_positions(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in the header, or -1 if it is missing."""
    header_names = F.transform(split_record(header), _unquote)
    return F.array(
        *((F.array_position(header_names, name) - 1).cast("int") for name in names)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Quotes within an unquoted field are treated as literals."""
    field_pattern = (
        rf"(?>{_QUOTED_FIELD}(?=,|\r?\z)|(?!{_UNCLOSED_QUOTED_FIELD}\z)[^,]*+)"
    )
    return line.contains('"') & line.rlike(
        rf"\A(?:{field_pattern},)*+{_UNCLOSED_QUOTED_FIELD}\z"
    )


def has_malformed_closing_quote(line: Column) -> Column:
    """Check whether a line starts with a quoted field that is not followed by a comma or the end of the line."""
    return line.rlike(rf"\A{_QUOTED_FIELD}(?!,|\r?\z)")


def _unquote(piece: Column) -> Column:
    unquoted = F.replace(
        F.substring(piece, 2, F.length(piece) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        piece.startswith('"') & piece.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted
    ).otherwise(piece)
