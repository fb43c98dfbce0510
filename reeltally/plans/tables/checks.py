"""Data quality checks to run before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.feeds import RATINGS
from reeltally.operators.joins import union_with_label
from reeltally.operators.messages import convert_fields, decode, parse_csv_lines
from reeltally.operators.quality import (
    compute_catalog_coverage,
    profile_columns,
    reconcile_files,
)
from reeltally.sources.inputs import STORED_TABLES, Source, open_inputs


def profile_stored_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, nulls, empty values and distinct values of every stored column.

    Empty strings and NaN count as empty values. Distinct counts are exact.
    """
    inputs = open_inputs(spark, source)
    profiles = {
        name: profile_columns(inputs.stored(feed))
        for feed, name in STORED_TABLES.items()
    }
    return union_with_label("table_name", profiles)


def catalog_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-check the stored tables for movies that are missing from the catalog, duplicated or unrated.

    ``pair_count`` (rating count times tag count) is the movie's weight in the tag reports.
    """
    inputs = open_inputs(spark, source)
    return compute_catalog_coverage(inputs.movies, inputs.ratings, inputs.tags)


def reconcile_files_with_topic(spark: SparkSession, source: Source) -> DataFrame:
    """Count the valid lines of each rating file that are missing from the topic, present once or duplicated.

    Lines and records are matched on their four typed columns using null-safe equality.
    """
    inputs = open_inputs(spark, source)
    lines = inputs.lines(RATINGS)
    topic_records = decode(inputs.topic(RATINGS).read(), RATINGS)
    return reconcile_files(
        lines,
        convert_fields(parse_csv_lines(lines, RATINGS), RATINGS),
        topic_records,
        RATINGS.columns,
    )
