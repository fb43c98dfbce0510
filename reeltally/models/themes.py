"""Latent Dirichlet allocation (LDA) with movies as documents, tags as words and themes as topics.

The model holds the expected number of edges per theme for every movie and tag. Each expectation-maximisation (EM)
iteration splits every edge among the themes using the counts at its endpoints, then re-aggregates the counts. Edges
are partitioned into blocks by movie, so a tag's counts are shuffled once per block containing it, not once per edge.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup, union_by_name
from reeltally.operators.link_blocks import Arrays, Block, LinkBlocks, Parcels
from reeltally.operators.partitioning import spread
from reeltally.operators.ranking import top_n_per_group
from reeltally.sources.scratch import ScratchTable, materialize

NUM_ITERATIONS = 25
TAGS_PER_NAME = 5

# Dirichlet priors, expressed as pseudo-counts per theme for every movie and every tag.
_MOVIE_PRIOR = 0.1
_TAG_PRIOR = 0.01
# Tags that appear on only one movie all behave identically, so they share this sentinel id during training.
_UNSHARED_TAG_ID = -1
# Iterations between checkpoints are only cached, so losing an executor recomputes at most this many.
_CHECKPOINT_INTERVAL = 3
# The messages that an iteration needs from the previous one.
_STATE_MESSAGE_NAMES = ("counts", "parts", "totals")


def fit_theme_mixtures(
    tags: DataFrame, themes: int, seed: int, passes: int = NUM_ITERATIONS
) -> DataFrame:
    """Fit LDA on distinct movie-tag pairs and return the ``weight`` of every theme in every movie.

    A movie's weights sum to 1. A tag on only one movie inherits that movie's themes, so the weights are uniform if a
    movie shares no tag with another. ``theme_tags`` labels each theme with its most probable tags.
    """
    pairs = ScratchTable(tags, count=F.count("*"))
    tag_stats = pairs.rows.groupBy("tag").agg(
        F.count("*").alias("movies"), F.min("movie_id").alias("movie_id")
    )
    tag_id = F.when(F.col("movies") > 1, F.monotonically_increasing_id()).otherwise(
        _UNSHARED_TAG_ID
    )
    vocabulary = materialize(
        tag_stats.select("tag", "movie_id", tag_id.alias("number"))
    )
    draws = (
        F.expr(f"tinyint(1 + pmod(xxhash64(tag, {theme}, {seed}), 100)) draw_{theme}")
        for theme in range(themes)
    )
    edges = lookup(pairs.rows, vocabulary.drop("movie_id"), "tag").select(
        "movie_id", "number", *draws
    )
    with LinkBlocks(edges, pairs.metrics["count"], "movie_id", "number") as graph:
        movies, shared_tags = _fit(graph, themes, passes)

    is_shared = F.col("number") != _UNSHARED_TAG_ID
    tag_counts = union_by_name(
        vocabulary.filter(is_shared)
        .join(shared_tags, "number")
        .select("tag", "counts"),
        vocabulary.filter(~is_shared)
        .join(movies, "movie_id")
        .select("tag", F.col("unshared").alias("counts")),
    )
    exploded_counts = F.posexplode("counts").alias("theme", "count")
    labels = _label_themes(
        spread(tag_counts, vocabulary.count() * themes, "tag").select(
            "tag", exploded_counts
        )
    )
    edge_count = F.aggregate(
        "counts", F.lit(0.0), lambda acc, count: acc + count
    ).alias("links")
    # There is only one label per theme, so the labels are small enough to broadcast.
    labelled = movies.select("movie_id", edge_count, exploded_counts).join(
        F.broadcast(labels), "theme"
    )
    return labelled.select(
        "movie_id",
        "theme",
        "theme_tags",
        (F.col("count") / F.col("links")).alias("weight"),
    )


def _fit(graph: LinkBlocks, themes: int, passes: int) -> tuple[DataFrame, DataFrame]:
    """Run EM and return the theme ``counts`` of the movies and of the shared tags.

    A movie's ``unshared`` column holds the counts for each tag that appears only on that movie.
    """
    model = ScratchTable(
        graph.home.apply(None, partial(_first_iteration, themes=themes))
    )
    for iteration in range(0, passes, _CHECKPOINT_INTERVAL):
        cached = []
        state = _run_iteration(graph, model.rows)
        try:
            for _ in range(min(_CHECKPOINT_INTERVAL, passes - iteration) - 1):
                cached.append(_select_messages(state, *_STATE_MESSAGE_NAMES).persist())
                cached[-1].count()
                state = _run_iteration(graph, cached[-1])
            model = model.replace(
                state
                if iteration + _CHECKPOINT_INTERVAL >= passes
                else _select_messages(state, *_STATE_MESSAGE_NAMES)
            )
        finally:
            for df in reversed(cached):
                df.unpersist()

    def build_movie_columns(movies: Block, got: Arrays) -> dict:
        return {
            "movie_id": movies.ids,
            "counts": _to_list_array(got["counts"]),
            "unshared": _to_list_array(got["unshared"]),
        }

    def build_tag_columns(tags: Block, got: Arrays) -> dict:
        return {"number": tags.ids, "counts": _to_list_array(_tag_counts(tags, got))}

    movie_schema = "movie_id bigint, counts array<double>, unshared array<double>"
    movie_counts = graph.home.table(
        _select_messages(model.rows, "counts", "unshared"),
        build_movie_columns,
        movie_schema,
    )
    tag_counts = graph.away.table(
        _select_messages(model.rows, "parts"),
        build_tag_columns,
        "number bigint, counts array<double>",
    )
    return materialize(movie_counts), materialize(tag_counts)


def _run_iteration(graph: LinkBlocks, state: DataFrame) -> DataFrame:
    probabilities = graph.away.apply(
        _select_messages(state, "parts", "totals"), _tag_probabilities
    )
    return graph.home.apply(
        union_by_name(_select_messages(state, "counts"), probabilities), _next_iteration
    )


def _select_messages(state: DataFrame, *names: str) -> DataFrame:
    return state.filter(F.col("name").isin(*names))


def _first_iteration(movies: Block, _: Arrays, themes: int) -> Parcels:
    draws = np.empty((len(movies.slot_ids), themes))
    for theme in range(themes):
        draws[movies.slots, theme] = movies.weights[f"draw_{theme}"]
    return _compute_expected_counts(
        movies, np.ones((len(movies.ids), themes)), draws**2
    )


def _next_iteration(movies: Block, got: Arrays) -> Parcels:
    return _compute_expected_counts(
        movies, got["counts"] + _MOVIE_PRIOR, got["chances"]
    )


def _compute_expected_counts(
    movies: Block, movie_weights: np.ndarray, tag_weights: np.ndarray
) -> Parcels:
    """Compute the movie ``counts`` and this block's partial tag counts (``parts``) from their theme weights."""
    tag_weights = np.where(
        movies.slot_ids[:, None] == _UNSHARED_TAG_ID, 1.0, tag_weights
    )
    weights = [
        movie[movies.nodes] * tag[movies.slots]
        for movie, tag in zip(movie_weights.T, tag_weights.T, strict=True)
    ]
    weight_sum = sum(weights)
    counts = np.column_stack(
        [movies.by_node(weight / weight_sum) for weight in weights]
    )
    tag_messages = movies.send(
        parts=np.column_stack(
            [movies.by_slot(weight / weight_sum) for weight in weights]
        )
    )
    totals = {"totals": counts.sum(axis=0, keepdims=True)}
    local_messages = movies.keep(
        counts=counts, unshared=movie_weights / movie_weights.sum(axis=1, keepdims=True)
    )
    return local_messages + [
        (block_id, arrays | totals) for block_id, arrays in tag_messages
    ]


def _tag_counts(tags: Block, got: Arrays) -> np.ndarray:
    return np.column_stack(
        [tags.by_node(partial_counts) for partial_counts in got["parts"].T]
    )


def _tag_probabilities(tags: Block, got: Arrays) -> Parcels:
    """Compute each tag's probability under each theme and send it to the movie blocks as ``chances``."""
    probabilities = (_tag_counts(tags, got) + _TAG_PRIOR) / (
        got["totals"].sum(axis=0) + 1
    )
    return tags.send(chances=probabilities[tags.nodes])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _label_themes(tag_counts: DataFrame) -> DataFrame:
    top_tags = top_n_per_group(
        tag_counts, ["theme"], [F.desc("count"), "tag"], TAGS_PER_NAME
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"]
    return top_tags.groupBy("theme").agg(
        F.array_join(sorted_tags, " | ").alias("theme_tags")
    )
