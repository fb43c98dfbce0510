"""Jobs that convert between CSV files and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import map_concurrently, run_concurrently
from reeltally.feeds import ALL_COLUMNS, FEEDS, MOVIES, RATINGS, TAGS
from reeltally.operators.joins import union_with_label
from reeltally.operators.messages import convert_fields, parse_csv_lines, is_valid
from reeltally.operators.quality import profile_columns
from reeltally.operators.selection import (
    filter_valid_movies,
    filter_valid_ratings,
    filter_valid_tags,
)
from reeltally.sources.csv_files import read_feed_files, write_csv, write_feed_files
from reeltally.sources.filesystem import write_table
from reeltally.sources.inputs import STORED_TABLES, Source, open_inputs
from reeltally.sources.scratch import ScratchTable, resolve_output_path
from reeltally.sources.synthetic import SyntheticData


def load_rating_files(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Load rating lines directly into a typed table, bypassing the topic.

    Lines without a valid movie id or rating go to a reject table with their file name, line number, text and reason.
    """
    lines = convert_fields(
        parse_csv_lines(open_inputs(spark, source).lines(RATINGS), RATINGS), RATINGS
    )
    staged = ScratchTable(
        lines.drop("fields").withColumn(
            "line_text", F.when(~is_valid(), F.col("line_text"))
        )
    )
    accepted = staged.rows.filter(is_valid()).select(
        "file_name", "line_no", *RATINGS.columns
    )
    rejected = staged.rows.filter(~is_valid()).select(
        "file_name", "line_no", "line_text", "reason"
    )
    output_path = resolve_output_path(spark, output_dir, "loaded_ratings")
    loaded, _ = run_concurrently(
        spark,
        lambda: write_table(accepted, f"{output_path}/accepted"),
        lambda: write_table(rejected, f"{output_path}/rejected"),
    )
    staged.discard()
    return loaded


def export_catalog_csv(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the stored movies as CSV for other tools and return the rows read back from the files.

    The round trip is lossless: nulls and empty strings stay distinct, and quotes and line breaks are preserved.
    """
    output_path = resolve_output_path(spark, output_dir, "catalog_csv")
    return write_csv(
        open_inputs(spark, source).movies, output_path, single_file=single_file
    )


def export_feed_files(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Export the valid stored rows as CSV files for publishing and return them as a publisher would parse them.

    Publishing parses empty fields as empty strings, so a null title or genre list becomes an empty string.
    """
    inputs = open_inputs(spark, source)
    output_path = resolve_output_path(spark, output_dir, "feed_files")
    tables = {
        MOVIES: filter_valid_movies(inputs.movies),
        RATINGS: filter_valid_ratings(inputs.ratings),
        TAGS: filter_valid_tags(inputs.tags),
    }
    map_concurrently(
        spark, tables, lambda feed: write_feed_files(tables[feed], output_path, feed)
    )
    exported = {
        feed.name: convert_fields(read_feed_files(spark, output_path, feed), feed)
        for feed in tables
    }
    return union_with_label("topic", exported).select("topic", *ALL_COLUMNS)


def generate_stand_in_files(
    spark: SparkSession, source: Source, *, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate synthetic CSV files the size of the stored tables, for load tests that must not use real data.

    The files have the same rating and tag counts, drawn from the same number of movies and users. The result is a
    profile of their columns.
    """
    inputs = open_inputs(spark, source)
    stored = union_with_label(
        "feed", {feed.name: inputs.stored(feed) for feed in FEEDS}
    )
    counts = stored.agg(
        F.greatest(F.count_distinct("movie_id"), F.lit(1)).alias("movie_count"),
        F.greatest(F.count_distinct("user_id"), F.lit(1)).alias("user_count"),
        F.count_if(F.col("feed") == RATINGS.name).alias("rating_count"),
        F.count_if(F.col("feed") == TAGS.name).alias("tag_count"),
    ).first()
    generated = SyntheticData(**counts.asDict(), seed=seed).write(
        spark, resolve_output_path(spark, output_dir, "stand_in_files")
    )
    return union_with_label(
        "table_name",
        {STORED_TABLES[feed]: profile_columns(df) for feed, df in generated.items()},
    )
