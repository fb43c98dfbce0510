"""Tag statistics that are updated incrementally, without reprocessing earlier ratings and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.concurrency import run_concurrently
from reeltally.operators.joins import union_by_name
from reeltally.operators.totals import (
    EXACT_TOTALS_SCHEMA,
    compute_pair_totals,
    roll_up,
    with_exact_sum,
)
from reeltally.sources.scratch import ScratchTable
from reeltally.sources.tables import BucketedTotalsTable

NUM_BUCKETS = 2**16


def union_as_events(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Union cleaned ratings and tags into one batch or streaming DataFrame. Rating rows have a null ``tag``."""
    return union_by_name(
        ratings.select("movie_id", "rating"), tags.select("movie_id", "tag")
    )


class TagTotalsStore:
    """Persists rating totals per movie, tag counts per movie, and tag-rating pair totals per tag.

    The first two tables are bucketed by movie, so a batch can look up the ratings of newly tagged movies and the
    tags of newly rated movies. The third is bucketed by tag.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.movie_totals = BucketedTotalsTable(
            spark, f"{folder}/movie_totals", "movie_id bigint", EXACT_TOTALS_SCHEMA
        )
        self.tag_uses = BucketedTotalsTable(
            spark,
            f"{folder}/tag_uses",
            "movie_id bigint, tag string",
            "tag_uses bigint",
        )
        self.tag_totals = BucketedTotalsTable(
            spark, f"{folder}/tag_totals", "tag string", EXACT_TOTALS_SCHEMA
        )

    def add(self, events: DataFrame, version: int) -> DataFrame:
        """Add events from :func:`union_as_events` to the totals and return the per-tag deltas.

        The deltas come from joining new tag uses with all ratings, and existing tag uses with new ratings.
        """
        agg_exprs = F.count("*").alias("rating_count"), F.sum("rating").alias(
            "rating_sum"
        )
        batch_totals = ScratchTable(
            events.groupBy("movie_id", "tag")
            .agg(*agg_exprs)
            .withColumn("part", _bucket_id("movie_id"))
        )
        new_ratings = with_exact_sum(batch_totals.rows.filter(F.isnull("tag")))
        new_tag_uses = batch_totals.rows.filter(F.isnotnull("tag")).withColumnRenamed(
            "rating_count", "tag_uses"
        )
        new_ratings, new_tag_uses = run_concurrently(
            events.sparkSession,
            lambda: self.movie_totals.commit(new_ratings, version),
            lambda: self.tag_uses.commit(new_tag_uses, version),
        )
        batch_totals.discard()
        deltas = union_by_name(
            compute_pair_totals(
                new_tag_uses, self.movie_totals.read_parts(new_tag_uses).drop("part")
            ),
            compute_pair_totals(
                self.tag_uses.read_parts(new_ratings, before=version),
                new_ratings.drop("part"),
            ),
        )
        return self.tag_totals.commit(
            roll_up(deltas, "tag").withColumn("part", _bucket_id("tag")), version
        )


def _bucket_id(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS))
