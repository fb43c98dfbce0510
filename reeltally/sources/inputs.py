"""Job inputs: stored tables, topics and raw CSV lines to be published."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import FEEDS, MOVIES, RATINGS, TAGS, Feed
from reeltally.sources.topics import FolderTopic, Topic, Topics, stream_parquet

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

# Each table is stored in the data folder as NAME.parquet, either a single file or a directory.
STORED_TABLES = {MOVIES: "movies", RATINGS: "ratings", TAGS: "movie_tags"}
MESSAGE_TABLES = {
    MOVIES: "movie_messages",
    RATINGS: "rating_messages",
    TAGS: "tag_messages",
}
LINE_TABLES = {MOVIES: "movie_lines", RATINGS: "rating_lines", TAGS: "tag_lines"}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in a data folder. If set, ``live_topics`` overrides the folder's message tables.

    ``stream_options``, such as ``maxFilesPerTrigger``, apply when a table in the folder is read as a stream.
    """

    spark: SparkSession
    folder: str | None = None
    live_topics: Topics | None = None
    stream_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def movies(self) -> DataFrame:
        return self.stored(MOVIES)

    @property
    def ratings(self) -> DataFrame:
        return self.stored(RATINGS)

    @property
    def tags(self) -> DataFrame:
        return self.stored(TAGS)

    @property
    def topics(self) -> Topics:
        return {feed: self.topic(feed) for feed in FEEDS}

    def stored(self, feed: Feed) -> DataFrame:
        """Read the feed's typed table without cleaning it. Any column may be null and rows may be duplicated."""
        return self.spark.read.schema(feed.schema).parquet(
            self._path(STORED_TABLES[feed])
        )

    def topic(self, feed: Feed) -> Topic:
        if self.live_topics:
            return self.live_topics[feed]
        return FolderTopic(
            self.spark, self._path(MESSAGE_TABLES[feed]), feed.name, self.stream_options
        )

    def lines(self, feed: Feed) -> DataFrame:
        """Read the feed's unparsed CSV records. Line 1 of each file is the header."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(
            self._path(LINE_TABLES[feed])
        )

    def line_stream(self, feed: Feed) -> DataFrame:
        return stream_parquet(
            self.spark, self._path(LINE_TABLES[feed]), LINE_SCHEMA, self.stream_options
        )

    def _path(self, table_name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"This job reads the table {table_name}, but no data folder was given."
            )
        return f"{self.folder}/{table_name}.parquet"


Source = str | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Create ``Inputs`` from a data folder path, or return a preconfigured ``Inputs`` unchanged."""
    return source if isinstance(source, Inputs) else Inputs(spark, str(source))
