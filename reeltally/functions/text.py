"""Column expressions for parsing genre lists and normalizing tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_genres(genres: Column) -> Column:
    """Split a pipe-delimited list such as ``Action|Adventure``, without trimming whitespace."""
    return F.split(genres, r"\|")


def primary_genre(genres: Column) -> Column:
    """Return the first genre in the list, or null if it is blank."""
    return F.nullif(F.trim(F.substring_index(genres, "|", 1)), F.lit(""))


def normalize_tag(tag: Column) -> Column:
    """Lowercase a tag, then collapse and trim whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(tag), r"[ \t\r\n]+", " "))
