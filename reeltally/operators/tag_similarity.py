"""Find movies with similar tag sets using sorted MinHash signatures (an LSH forest; Bawa et al., 2005).

Sorting by signature puts similar sets next to each other. Each movie is compared with its next few neighbours
in several sort orders, so the work is linear in the number of movies, even if a third of them have identical tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup, skew_join, union_by_name
from reeltally.operators.overlap import explode_symmetric_pair
from reeltally.operators.partitioning import spread
from reeltally.operators.ranking import add_global_row_number, top_n_per_group
from reeltally.sources.scratch import ScratchTable, materialize

SIGNATURE_LENGTH = 4
NUM_ORDERINGS = 12
TAGS_PER_LIST = 1_000


def find_similar_by_tags(
    tags: DataFrame,
    places: int,
    min_tags: int,
    *,
    orderings: int = NUM_ORDERINGS,
    neighbours: int = 2,
) -> DataFrame:
    """Find up to ``places`` approximate nearest neighbours for each movie with at least ``min_tags`` distinct tags.

    The Jaccard ``similarity`` is exact. Recall improves with more ``orderings`` or ``neighbours`` and drops as the
    number of movies grows. The result does not depend on input partitioning.
    """
    links = materialize(
        tags.select("movie_id", F.xxhash64("tag").alias("tag")).distinct()
    )
    set_sizes = (
        links.groupBy("movie_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_tags)
    )
    # A tag unique to one movie counts toward its set size but cannot appear in an intersection.
    shared_tags = links.groupBy("tag").count().filter(F.col("count") > 1)
    shared_links = materialize(
        skew_join(
            skew_join(links, shared_tags, "tag", "left_semi"), set_sizes, "movie_id"
        )
    )

    pairs = ScratchTable(
        _generate_candidate_pairs(shared_links, orderings, neighbours),
        count=F.count("*"),
    )
    fits_in_array = F.col("larger_size") <= TAGS_PER_LIST
    common_counts = union_by_name(
        _count_common_tags_by_array(pairs.rows.filter(fits_in_array), shared_links),
        _count_common_tags_by_join(pairs.rows.filter(~fits_in_array), shared_links),
    )
    similarity = (F.col("count") / (F.col("sizes") - F.col("count"))).alias(
        "similarity"
    )
    directed_pairs = common_counts.filter(F.col("count") > 0).select(
        explode_symmetric_pair(F.col("movie_id"), F.col("larger_id")), similarity
    )
    by_movie = spread(directed_pairs, 2 * pairs.metrics["count"], "movie_id")
    return top_n_per_group(
        by_movie, ["movie_id"], [F.desc("similarity"), "similar_id"], places
    ).drop("place")


def _count_common_tags_by_array(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count each pair's common tags by array intersection, using one row per pair regardless of tag count."""
    small_set_links = links.filter(F.col("size") <= TAGS_PER_LIST)
    tag_arrays = materialize(
        small_set_links.groupBy("movie_id").agg(
            F.sort_array(F.collect_list("tag")).alias("tags")
        )
    )
    pairs_with_tags = lookup(
        lookup(pairs, tag_arrays, "movie_id"),
        tag_arrays.toDF("larger_id", "larger_tags"),
        "larger_id",
    )
    common_count = F.size(F.array_intersect("tags", "larger_tags")).alias("count")
    return pairs_with_tags.select("movie_id", "larger_id", "sizes", common_count)


def _count_common_tags_by_join(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count common tags by joining the smaller set to the larger, when the larger is too big for an array."""
    probes = skew_join(pairs, links.drop("size"), "movie_id")
    larger_sets = links.filter(F.col("size") > TAGS_PER_LIST).select(
        F.col("movie_id").alias("larger_id"), "tag"
    )
    return (
        skew_join(probes, larger_sets, ["larger_id", "tag"])
        .groupBy("movie_id", "larger_id", "sizes")
        .count()
    )


def _generate_candidate_pairs(
    links: DataFrame, orderings: int, neighbours: int
) -> DataFrame:
    """Return distinct (``movie_id``, ``larger_id``) candidates with their summed tag set ``sizes`` and ``larger_size``."""
    hash_count = max(orderings, SIGNATURE_LENGTH)
    minhashes = links.groupBy("movie_id", "size").agg(
        F.array(
            *(F.min(F.xxhash64("tag", F.lit(seed))) for seed in range(hash_count))
        ).alias("minimums")
    )
    signature = [
        F.get("minimums", (F.col("ordering") + offset) % hash_count)
        for offset in range(SIGNATURE_LENGTH)
    ]
    movie_signatures = minhashes.withColumn(
        "ordering", F.explode(F.lit(list(range(orderings))))
    ).select(
        "ordering",
        F.struct(*signature, "size", F.xxhash64("movie_id", "ordering")).alias(
            "signature"
        ),
        F.struct("size", "movie_id").alias("movie"),
    )
    ranked = materialize(
        add_global_row_number(movie_signatures, ["ordering", "signature"]).drop(
            "signature"
        )
    )
    neighbour_positions = ranked.withColumn(
        "place", F.explode(F.sequence(F.col("place") + 1, F.col("place") + neighbours))
    )
    smaller = F.least("movie", "neighbour")
    larger = F.greatest("movie", "neighbour")
    return (
        neighbour_positions.join(
            ranked.withColumnRenamed("movie", "neighbour"), ["ordering", "place"]
        )
        .select(
            smaller["movie_id"].alias("movie_id"),
            larger["movie_id"].alias("larger_id"),
            (smaller["size"] + larger["size"]).alias("sizes"),
            larger["size"].alias("larger_size"),
        )
        .distinct()
    )
