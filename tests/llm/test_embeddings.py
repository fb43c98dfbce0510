"""Tests for embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from reeltally.llm import embedding_duplicates, neighbours
from reeltally.llm.embedding_duplicates import (
    NUM_PROJECTIONS,
    LshParams,
    embedding_groups,
    find_candidate_pairs,
)
from reeltally.llm.neighbours import InnerProductEstimator, OneBitIndex
from tests.llm.support import find_components, create_embeddings_df
from tests.support import assert_same_rows, collect_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


@pytest.mark.parametrize("vectors_per_block", [150, 10_000])
def test_edge_counts_and_groups_match_brute_force(
    spark, monkeypatch, vectors_per_block
):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_BLOCK", vectors_per_block)
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((150, 48)))
    dense_cluster = rotate_to_cosine(
        rng, base_vectors[[0] * 200], rng.uniform(0.96, 1, 200)
    )
    vector_sets = [
        base_vectors,
        7 * rotate_to_cosine(rng, base_vectors, rng.uniform(0.94, 0.96, 150)),
        dense_cluster,
        base_vectors[[0, 0, 1]],
    ]
    vectors = rng.permutation(np.vstack(vector_sets)).astype(np.float32)

    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    component_ids = find_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, min_id, min_id == vec_id)
        for vec_id, min_id in component_ids.items()
    ]
    df = create_embeddings_df(
        spark, list(enumerate(vectors)), "id", "copies", "component", "n_links"
    )
    assert_same_rows(embedding_groups(df), expected)


@pytest.mark.parametrize(
    ("queries", "others"),
    [(slice(0, 300), slice(0, 300)), (slice(0, 170), slice(170, 300))],
)
def test_candidate_pairs_match_brute_force_collision_counting(queries, others):
    unit_vectors = l2_normalize(np.random.default_rng(0).standard_normal((300, 4)))
    lsh_params = LshParams.of(300, 0.95, 0.999)
    projections = (
        unit_vectors @ np.random.default_rng(2).standard_normal((NUM_PROJECTIONS, 4)).T
    )
    collisions = (
        np.abs(projections[:, None] - projections) <= lsh_params.half_window
    ).sum(axis=2)
    candidate_pairs = np.argwhere(
        np.triu(collisions >= lsh_params.min_collisions, 1)
    ).tolist()
    expected = [
        [a, b] for a, b in candidate_pairs if a < queries.stop and b >= others.start
    ]
    actual = np.hstack(
        [
            np.stack(pairs)
            for pairs in find_candidate_pairs(unit_vectors, queries, others, lsh_params)
        ]
    )
    assert actual.T.tolist() == expected and len(expected) > 100


def test_isolates_invalid_vectors_and_groups_duplicates(spark):
    singleton_rows = list(
        enumerate([*INVALID_VECTORS, *INVALID_VECTORS, [3.0, 4.0, 0.0]])
    )
    rows = [
        *singleton_rows,
        (None, [3.0, 4.0]),
        (50, [3.0, 4.0]),
        (50, [3.0, 4.0]),
        (51, [3e30, 4e30]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in singleton_rows] + [
        (None, 0, None, True),
        *[(50, 2, 50, True)] * 2,
    ]
    assert_same_rows(
        embedding_groups(create_embeddings_df(spark, rows)),
        [*expected, (51, 2, 50, False)],
    )


def test_empty_input_returns_no_groups_or_neighbours(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert collect_rows(embedding_groups(empty_df)) == []
    assert (
        collect_rows(OneBitIndex(empty_df).search(single_row_df, 3))
        == collect_rows(OneBitIndex(single_row_df).search(empty_df, 3))
        == []
    )


@pytest.fixture(scope="module")
def spread():
    """Random vectors with varying norms and a non-zero mean."""
    rng = np.random.default_rng(1)
    return (
        rng.standard_normal((1_500, 40)) * rng.uniform(0.5, 2, (1_500, 1)) + 0.5
    ).astype(np.float32)


def test_search_recalls_top_inner_products_across_shards(spark, spread, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_SHARD", 600)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 40)
    df = create_embeddings_df(
        spark, list(enumerate(spread)), "score", "rank", "shard", "code"
    )
    actual = collect_rows(
        OneBitIndex(df)
        .search(df.filter("vec_id % 20 = 0"), 10)
        .orderBy("query_id", "rank")
    )

    inner_products = spread.astype(float) @ spread.astype(float).T
    np.fill_diagonal(inner_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 1_500, 20)
        for vec_id in np.argsort(-inner_products[query_id])[:10].tolist()
    }
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.99 * len(expected)
    assert [rank for _, rank, *_ in actual] == list(range(1, 11)) * 75
    assert [score for *_, score in actual] == pytest.approx(
        [inner_products[row[0], row[2]] for row in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_estimates_are_unbiased_and_within_error_bounds(spark, spread):
    index = OneBitIndex(create_embeddings_df(spark, list(enumerate(spread))))
    queries = spread[:50].astype(float)
    estimates, deviations = InnerProductEstimator(
        index.entries.orderBy("vec_id").toArrow(), index.centroids[40]
    )(queries)
    z_scores = (estimates - queries @ spread.T) / deviations
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.5 < z_scores.std() <= 1
        and np.mean(z_scores < -3) < 0.002
    )


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (4, [2.0, 5.0]),
        (4, [2.0, 5.0]),
        (6, [-1.0, 0.0]),
        (7, [9.0]),
    ]
    df = create_embeddings_df(
        spark, [*valid_rows, (None, [8.0, 8.0]), *enumerate(INVALID_VECTORS, 20)]
    )
    actual = OneBitIndex(df).search(
        df.filter("vec_id = 0 OR vec_id >= 20 OR vec_id = 7"), 5
    )
    assert_same_rows(actual, [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 6, -1.0)])
