"""Data quality checks: column profiling, catalog coverage and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from reeltally.operators.joins import skew_join, union_by_name
from reeltally.operators.messages import is_valid


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's rows, nulls, empty strings or NaNs, and distinct values in a single scan."""
    profiles = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.count_if(_is_empty_or_nan(field)).alias("void_count"),
            F.count_distinct(field.name).alias("distinct_count"),
        )
        for field in df.schema
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _is_empty_or_nan(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.col(field.name) == ""
    return (
        F.isnan(field.name) if isinstance(field.dataType, DoubleType) else F.lit(False)
    )


def compute_catalog_coverage(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Count catalog entries, valid ratings and valid tags for each movie ID in any of the raw tables."""
    movie_refs = union_by_name(
        movies.select("movie_id", F.lit(True).alias("is_entry")),
        ratings.select(
            "movie_id",
            (F.col("rating").isNotNull() & ~F.isnan("rating")).alias("is_rating"),
        ),
        tags.select("movie_id", F.col("tag").isNotNull().alias("is_tag")),
    )
    return (
        movie_refs.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count_if("is_entry").alias("catalog_rows"),
            F.count_if("is_rating").alias("rating_count"),
            F.count_if("is_tag").alias("tag_count"),
        )
        .withColumn("pair_count", F.col("rating_count") * F.col("tag_count"))
    )


def reconcile_files(
    files: DataFrame, lines: DataFrame, received: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count each file's valid ``lines`` and how many of them match zero, one or multiple ``received`` rows."""
    source_counts = (
        lines.filter(is_valid())
        .groupBy("file_name", *join_keys)
        .agg(F.count("*").alias("lines"))
    )
    received_counts = received.groupBy(*join_keys).agg(F.count("*").alias("matches"))
    joined = skew_join(source_counts, received_counts, join_keys, "left").drop(
        *join_keys
    )

    def count_lines_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("lines"))))

    match_count = F.zeroifnull("matches")
    return (
        union_by_name(joined, files.select("file_name"))
        .groupBy("file_name")
        .agg(
            count_lines_where(F.lit(True)).alias("valid_rows"),
            count_lines_where(match_count == 0).alias("missing_rows"),
            count_lines_where(match_count == 1).alias("found_once"),
            count_lines_where(match_count > 1).alias("found_repeatedly"),
        )
    )
