"""Item-based collaborative filtering: recommend the nearest neighbours of the movies a user has rated.

A movie's score for a user is the fraction of all users who liked it, plus the mean probability that someone who rated
one of the user's movies also liked it. The second term applies only to neighbours of the user's movies, so the
candidates are those neighbours and the most-liked unrated movies. No user is scored against the whole catalog.
Neighbours are found by MinHash LSH on each movie's set of raters. All movies in a bucket are paired with each other,
and large buckets are split into tiles that are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup, skew_join, union_by_name
from reeltally.operators.movie_stats import HIGH_RATING
from reeltally.operators.overlap import explode_symmetric_pair, count_cooccurrences
from reeltally.operators.partitioning import spread
from reeltally.operators.ranking import add_global_row_number, top_n_per_group
from reeltally.sources.scratch import ScratchTable, materialize

# Neighbours kept per movie. Scoring cost grows linearly with this value.
NUM_NEIGHBOURS = 5
# Pseudo-count added to a movie's audience size to down-weight overlaps with small audiences.
AUDIENCE_DAMPING = 20
NUM_HASHES = 32

_MIN_COLLISIONS = 2
_RANKS_PER_ROW = 1_000
_RATERS_PER_SHARD = 100_000
# The fields of a neighbour, and the corresponding array columns that hold them for all neighbours of a movie.
_NEIGHBOUR_FIELDS = {
    "similar_id": "bigint",
    "likes": "int",
    "other_audience": "int",
    "collisions": "tinyint",
}
_NEIGHBOUR_LIST_COLUMNS = ("ids", "likes", "audiences", "collisions")


def recommend(
    ratings: DataFrame, places: int, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return up to ``places`` top-scoring movies per user, among those rated only by other users."""
    liked = (F.max("rating") >= HIGH_RATING).alias("liked")
    num_ratings = ratings.count()
    edges = materialize(
        spread(ratings, num_ratings, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(liked)
    )
    num_rated = F.count("*").alias("rated")
    users = ScratchTable(
        edges.groupBy("user_id").agg(num_rated),
        count=F.count("*"),
        most=F.zeroifnull(F.max("rated")),
    )
    movies = materialize(
        edges.groupBy("movie_id").agg(
            F.count("*").alias("audience"), F.count_if("liked").alias("likes")
        )
    )

    fallback = _get_fallback_candidates(
        users.rows,
        edges,
        _rank_top_movies(movies, users.metrics["most"] + places),
        places,
    )
    defaults = {
        "audiences": F.array(F.lit(0)),
        "collisions": F.array(F.lit(0).cast("tinyint")),
        "audience": F.lit(0),
    }
    singleton_arrays = F.array("movie_id").alias("ids"), F.array(
        F.col("likes").cast("int")
    ).alias("likes")
    candidate_lists = union_by_name(
        lookup(
            edges.drop("liked"),
            _build_neighbour_lists(
                _find_neighbours(edges, num_ratings, movies, neighbours)
            ),
            "movie_id",
            "left",
        ),
        fallback.select("user_id", *singleton_arrays).withColumns(defaults),
    )
    # Partition by user before exploding the arrays, so that scoring and top-N selection need no further shuffle.
    by_user = spread(
        candidate_lists,
        num_ratings * (neighbours + 1) + users.metrics["count"] * places,
        "user_id",
    )
    candidates = _score_candidates(by_user, users.metrics["count"])
    ranked = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "movie_id"], places
    )
    return ranked.select("user_id", "place", "movie_id", "score")


def _build_neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """Collect each movie's neighbours into one row of parallel arrays.

    The arrays are joined to every rating, so they hold small integers, which compress better than probabilities.
    """
    grouped = neighbours.groupBy("movie_id", "audience").agg(
        F.collect_list(F.struct(*_NEIGHBOUR_FIELDS)).alias("all")
    )
    array_cols = (
        F.col(f"all.{name}").cast(f"array<{dtype}>")
        for name, dtype in _NEIGHBOUR_FIELDS.items()
    )
    return materialize(
        grouped.select("movie_id", "audience", *array_cols).toDF(
            "movie_id", "audience", *_NEIGHBOUR_LIST_COLUMNS
        )
    )


def _score_candidates(candidate_lists: DataFrame, num_users: int) -> DataFrame:
    """Compute the ``score`` of each user's unrated candidates. Input rows derived from a rating have its ``movie_id``."""
    with_counts = candidate_lists.withColumn(
        "rated", F.count("movie_id").over(Window.partitionBy("user_id"))
    )
    # Append the rated movie to the ids only. Its other fields are null after zipping, which marks it as rated.
    ids = F.coalesce(F.array_append("ids", F.col("movie_id")), F.array("movie_id"))
    candidate_cols = F.inline(F.arrays_zip(*_NEIGHBOUR_LIST_COLUMNS)).alias(
        *_NEIGHBOUR_FIELDS
    )
    score = F.max("likes") / num_users + F.sum(_like_probability() / F.col("rated"))
    return (
        with_counts.withColumn("ids", ids)
        .select("user_id", "rated", "audience", candidate_cols)
        .groupBy("user_id", F.col("similar_id").alias("movie_id"))
        .agg(score.alias("score"), F.bool_or(F.isnull("likes")).alias("is_rated"))
        .filter(~F.col("is_rated"))
    )


def _assign_lsh_buckets(
    edges: DataFrame, num_ratings: int, movies: DataFrame
) -> DataFrame:
    """Return one row per movie and ``bucket`` of its MinHash signature. Large audiences are hashed in shards."""
    hot_keys = movies.select(
        "movie_id", F.ceil(F.col("audience") / _RATERS_PER_SHARD).alias("shards")
    ).filter("shards > 1")
    shard = F.pmod(F.xxhash64("user_id"), "shards").alias("shard")
    sharded = edges.join(F.broadcast(hot_keys), "movie_id", "left").select(
        "movie_id", shard, "user_id"
    )
    min_hashes = {
        f"least_{seed}": F.min(F.xxhash64("user_id", F.lit(seed)))
        for seed in range(NUM_HASHES)
    }
    signatures = (
        spread(sharded, num_ratings, "movie_id", "shard")
        .groupBy("movie_id", "shard")
        .agg(*(min_hash.alias(name) for name, min_hash in min_hashes.items()))
        .groupBy("movie_id")
        .agg(F.array(*map(F.min, min_hashes)).alias("minimums"))
    )
    return materialize(
        signatures.select(
            "movie_id", F.explode(F.array_distinct("minimums")).alias("bucket")
        )
    )


def _find_neighbours(
    edges: DataFrame, num_ratings: int, movies: DataFrame, neighbours: int
) -> DataFrame:
    """Return each ``movie_id`` and its ``audience`` with its top neighbours by :func:`_like_probability`."""
    collisions = count_cooccurrences(
        _assign_lsh_buckets(edges, num_ratings, movies),
        "movie_id",
        "bucket",
        _MIN_COLLISIONS,
    )
    pairs = ScratchTable(
        collisions.select("a.item", "b.item", "common").toDF("a", "b", "collisions"),
        size=2 * F.count("*"),
    )
    directed_pairs = pairs.rows.select(
        explode_symmetric_pair(F.col("a"), F.col("b")), "collisions"
    )
    neighbour_stats = movies.withColumnsRenamed(
        {"movie_id": "similar_id", "audience": "other_audience"}
    )
    by_movie = spread(
        lookup(directed_pairs, neighbour_stats, "similar_id"),
        pairs.metrics["size"],
        "movie_id",
    )
    audiences = spread(movies.drop("likes"), pairs.metrics["size"], "movie_id")
    scored = by_movie.join(audiences.hint("shuffle_hash"), "movie_id").withColumn(
        "chance", _like_probability()
    )
    return top_n_per_group(
        scored, ["movie_id"], [F.desc("chance"), "similar_id"], neighbours
    )


def _like_probability() -> Column:
    """Estimate the probability that a movie's rater also rates and likes its neighbour; 0 without collisions."""
    # The collision rate estimates the Jaccard similarity, which gives the number of common raters.
    overlap = (
        F.col("collisions")
        / (NUM_HASHES + F.col("collisions"))
        * (F.col("audience") + F.col("other_audience"))
    )
    like_rate = (F.col("likes") + 1) / (F.col("other_audience") + 2)
    return (
        F.least(overlap, "audience", "other_audience")
        / (F.col("audience") + AUDIENCE_DAMPING)
        * like_rate
    )


def _rank_top_movies(movies: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most-liked movies, with their rank as ``place``."""
    ranked = add_global_row_number(
        movies.withColumn("best_first", -F.col("likes")), ["best_first", "movie_id"]
    )
    return materialize(
        ranked.filter(F.col("place") <= limit).select("place", "movie_id", "likes")
    )


def _get_fallback_candidates(
    users: DataFrame, edges: DataFrame, ranked_movies: DataFrame, places: int
) -> DataFrame:
    """Return enough top-ranked movies per user to leave ``places`` after excluding those they rated.

    The top ``2 * places`` suffice unless the user rated more than half of them. Ranks are generated in chunks, so
    that a very active user's rows are distributed across many tasks.
    """
    top_movies = F.broadcast(ranked_movies.filter(F.col("place") <= 2 * places))
    users = users.join(
        edges.join(top_movies, "movie_id", "left_semi").groupBy("user_id").count(),
        "user_id",
        "left",
    )
    last_rank = (
        F.when(F.col("count") > places, F.col("rated")).otherwise(F.zeroifnull("count"))
        + places
    )
    chunks = users.withColumn(
        "first", F.explode(F.sequence(F.lit(1), last_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, last_rank))
    user_ranks = chunks.repartition("user_id", "first").select(
        "user_id", F.explode(ranks).alias("place")
    )
    return skew_join(user_ranks, ranked_movies, "place").drop("place")
