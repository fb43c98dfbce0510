"""K-means segmentation of users by the genres of the movies they rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.operators.joins import lookup, skew_join
from reeltally.operators.partitioning import spread
from reeltally.operators.ranking import add_global_row_number
from reeltally.sources.scratch import ScratchTable, materialize


def taste_segments(genre_counts: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Cluster users on ``movie_count`` by genre, returning their ``segment`` and ``distance`` to its centroid."""
    counts = ScratchTable(genre_counts, size=F.count("*"))
    num_rows = counts.metrics["size"]
    share = (
        F.col("movie_count") / F.sum("movie_count").over(Window.partitionBy("user_id"))
    ).alias("share")
    profiles = materialize(
        spread(counts.rows, num_rows, "user_id").select("user_id", "genre", share)
    )
    return _with_distances(
        _cluster_profiles(profiles, num_segments, seed), profiles, num_rows
    )


def _cluster_profiles(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Assign users to segments by running k-means on sparse vectors with one dimension per genre."""
    genres = ScratchTable(
        add_global_row_number(profiles.select("genre").distinct(), ["genre"]),
        count=F.count("*"),
    )
    if not genres.metrics["count"]:
        return profiles.select("user_id", F.lit(0).alias("segment"))
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("place") - 1).alias("index"), "share"))
    )
    users = (
        skew_join(profiles, genres.rows, "genre")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
    )
    vector = _sparse_vector(
        genres.metrics["count"], F.col("entries.index"), F.col("entries.share")
    )
    vectors = materialize(users.select("user_id", vector.alias("features")))
    # Unlike the default solver, the row solver handles fewer distinct profiles than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        predictionCol="segment",
        maxIter=30,
        tol=0.002,
        solver="row",
    ).fit(vectors)
    return materialize(model.transform(vectors).select("user_id", "segment"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column through a JSON round trip, as Spark has no function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    struct = F.struct(*(column.alias(name) for name, column in fields.items()))
    return F.from_json(
        F.to_json(F.struct(struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _with_distances(
    assignments: DataFrame, profiles: DataFrame, num_rows: int
) -> DataFrame:
    """Compute each user's Euclidean distance to their segment's centroid over all genres.

    Genres missing from a user's profile contribute the remainder of the centroid's squared norm.
    """
    assigned_profiles = materialize(lookup(profiles, assignments, "user_id"))
    segment_sizes = assignments.groupBy("segment").count()
    centroids = materialize(
        assigned_profiles.groupBy("segment", "genre")
        .agg(F.sum("share").alias("shares"))
        .join(F.broadcast(segment_sizes), "segment")
        .select("segment", "genre", (F.col("shares") / F.col("count")).alias("mean"))
    )
    sq_norms = centroids.groupBy("segment").agg(F.sum(F.pow("mean", 2)).alias("whole"))
    user_sums = (
        spread(
            skew_join(assigned_profiles, centroids, ["segment", "genre"]),
            num_rows,
            "user_id",
        )
        .groupBy("user_id", "segment")
        .agg(
            F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("own"),
            F.sum(F.pow("mean", 2)).alias("covered"),
        )
    )
    distance = F.sqrt(
        F.col("own") + F.greatest(F.col("whole") - F.col("covered"), F.lit(0.0))
    )
    return user_sums.join(F.broadcast(sq_norms), "segment").select(
        "user_id", "segment", distance.alias("distance")
    )
