"""Schemas of the three feeds: field names in files and messages, data types and required fields."""

from __future__ import annotations

from dataclasses import dataclass

# Default message key for every feed; the publisher can override it.
KEY_FIELD = "movieId"
TOPIC_PARTITIONS = 3


@dataclass(frozen=True)
class Field:
    """A field in a feed's schema.

    It is serialized as a string under ``wire_name`` and stored as ``column`` with the SQL ``type``. A field with a
    ``reject_reason`` is required: records with a missing or invalid value are rejected with that reason.
    """

    wire_name: str
    column: str
    type: str
    reject_reason: str | None = None


@dataclass(frozen=True)
class Feed:
    """A record type, with its fields in CSV column order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def wire_names(self) -> list[str]:
        return [field.wire_name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)


_USER_ID = Field("userId", "user_id", "bigint")
_MOVIE_ID = Field(KEY_FIELD, "movie_id", "bigint", reject_reason="bad_movie_id")
_EVENT_EPOCH = Field("timestamp", "event_epoch", "bigint")

MOVIES = Feed(
    "movies",
    (_MOVIE_ID, Field("title", "title", "string"), Field("genres", "genres", "string")),
)
RATINGS = Feed(
    "ratings",
    (
        _USER_ID,
        _MOVIE_ID,
        Field("rating", "rating", "double", "bad_rating"),
        _EVENT_EPOCH,
    ),
)
TAGS = Feed(
    "tags", (_USER_ID, _MOVIE_ID, Field("tag", "tag", "string", "no_tag"), _EVENT_EPOCH)
)

FEEDS = (MOVIES, RATINGS, TAGS)

# Columns of the union of all feeds.
ALL_COLUMNS = ("user_id", "movie_id", "title", "genres", "rating", "tag", "event_epoch")
