"""Near-duplicate detection for embeddings, using collision-counting LSH on random projections.

Vectors are sorted along each random projection. Two vectors *collide* if one falls in the window centred on the
other. The collision count of a pair at the cosine threshold is binomially distributed, which determines the minimum
count for the target recall. Exact cosine similarity is computed only for pairs that reach this count.

A window covers a fixed fraction of the sorted vectors, so counting over the whole table would be quadratic.
Collisions are therefore counted within bounded-size buckets defined by random hyperplanes, using as many independent
hash tables as the recall requires. To avoid double counting, a pair is evaluated only in the first hash table in
which it shares a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.components import (
    connected_components,
    label_components,
    with_component,
)
from reeltally.llm.staging import StagedTable
from reeltally.llm.tiles import (
    TILE_KEYS,
    block_count,
    block_range,
    replicate_to_tiles,
    split_tile,
)
from reeltally.llm.vectors import (
    as_lists,
    as_matrix,
    group_by_dimension,
    normalize_vectors,
    is_valid_vector,
)
from reeltally.operators.joins import skew_join, union_by_name

MIN_COSINE = 0.95
RECALL = 0.9999
NUM_PROJECTIONS = 32
VECTORS_PER_BLOCK = 2_000

# Window half-width, in standard deviations of the projected distance of a pair at the cosine threshold.
_WINDOW_DEVIATIONS = 1.5
# Each hash table shuffles all vectors once, so this limits disk usage.
_HASH_TABLES_PER_PASS = 3
_COLLISION_BATCH_SIZE = 128


@dataclass(frozen=True)
class LshParams:
    """LSH parameters that achieve a target recall at ``min_cosine``, and higher recall for more similar pairs."""

    min_cosine: float
    half_window: float
    min_collisions: int
    planes: int
    cuts: int

    @classmethod
    def of(cls, vector_count: int, min_cosine: float, recall: float) -> LshParams:
        """Derive the parameters, splitting the false-negative budget evenly between bucketing and collision counting."""
        miss_rate = (1 - recall) / 2
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = (
            math.comb(NUM_PROJECTIONS, n) * p**n * (1 - p) ** (NUM_PROJECTIONS - n)
            for n in range(NUM_PROJECTIONS)
        )
        min_collisions = sum(cdf <= miss_rate for cdf in accumulate(pmf))
        num_planes = math.ceil(math.log2(max(vector_count / VECTORS_PER_BLOCK, 1)))
        split_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** num_planes
        num_tables = (
            math.ceil(math.log(miss_rate) / math.log(split_prob)) if split_prob else 1
        )
        return cls(
            min_cosine,
            _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * min_cosine),
            min_collisions,
            num_planes,
            num_tables,
        )


def embedding_groups(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the component) and ``kept`` for each row.

    Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. There are no false
    positives, and identical vectors are always linked. Vectors of different dimensions are never linked. A vector
    that is null, empty or zero, has a null or non-finite element, or has no id gets no links and is kept. Duplicate
    rows count as additional copies of their vector. Other columns are ignored, and empty input gives an empty result.
    """
    is_valid = is_valid_vector(F.col("embedding")) & F.col("vec_id").isNotNull()
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.col("embedding")).alias("embedding"),
    )
    deduplicated = (
        rows.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    vectors = StagedTable(deduplicated.withColumns(_digest_columns()))
    params = LshParams.of(vectors.count, min_cosine, recall)
    bucketed = StagedTable(_with_lsh_buckets(vectors.rows, params)).rows
    vectors.discard()
    matches = _find_similar_vectors(bucketed.drop("check"), params)

    match_counts = matches.groupBy("id", "vector").agg(
        F.sum("partners").alias("partners")
    )
    components = with_component(
        bucketed.drop("embedding", "cells"),
        connected_components(matches.select("id", "reaches")),
    )
    vector_stats = components.join(match_counts, ["id", "vector"], "left")
    component = F.coalesce("component", "vec_id")
    return skew_join(
        rows.withColumns(_digest_columns()),
        vector_stats,
        list(_digest_columns()),
        "left",
    ).select(
        "vec_id",
        (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _digest_columns() -> dict[str, Column]:
    """Return two 64-bit hashes of ``embedding``, used as the join key to avoid shuffling the vectors themselves."""
    return {
        "vector": F.xxhash64("embedding"),
        "check": F.xxhash64(F.lit("check"), "embedding"),
    }


def _with_lsh_buckets(vectors: DataFrame, params: LshParams) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, matrix in group_by_dimension(batch):
                yield group.append_column(
                    "cells",
                    as_lists(
                        _compute_lsh_buckets(normalize_vectors(matrix)[0], params)
                    ),
                )

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, cells array<bigint>"
    )


def _find_similar_vectors(bucketed: DataFrame, params: LshParams) -> DataFrame:
    """Return the matching row count (``partners``) and local component id (``reaches``) per matched vector and tile."""

    def match_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_matches(tile, params)

    bucket_keys = ["dimension", "cut", "cell"]
    dimension = F.size("embedding").alias("dimension")
    members = bucketed.select(
        "*", dimension, F.posexplode("cells").alias("cut", "cell")
    )
    bucket_sizes = members.groupBy(*bucket_keys).agg(
        block_count(F.count("*"), VECTORS_PER_BLOCK).alias("blocks")
    )
    large_buckets = StagedTable(bucket_sizes.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    with_blocks = members.join(large_buckets.lookup, bucket_keys, "left").withColumn(
        "block", F.pmod("vector", num_blocks)
    )
    with_blocks = with_blocks.withColumn(
        "earlier_cells", F.slice("cells", 1, F.col("cut"))
    )
    tiles = replicate_to_tiles(with_blocks, block_range(num_blocks)).drop(
        "blocks", "cells"
    )

    schema = "id bigint, vector bigint, partners bigint, reaches bigint"
    matches = []
    for first_table in range(0, params.cuts, _HASH_TABLES_PER_PASS):
        pass_tiles = tiles.filter(
            F.col("cut").between(first_table, first_table + _HASH_TABLES_PER_PASS - 1)
        )
        matches.append(
            StagedTable(
                pass_tiles.groupBy(*bucket_keys, *TILE_KEYS).applyInArrow(
                    match_tile, schema
                )
            ).rows
        )
    large_buckets.discard()
    return union_by_name(*matches)


def _compute_lsh_buckets(unit_vectors: np.ndarray, params: LshParams) -> np.ndarray:
    """Return each vector's bucket id in each hash table, with one sign bit per hyperplane."""
    hyperplanes = np.random.default_rng(1).standard_normal(
        (unit_vectors.shape[1], params.cuts * params.planes)
    )
    sign_bits = (unit_vectors @ hyperplanes > 0).reshape(
        len(unit_vectors), params.cuts, params.planes
    )
    return sign_bits @ (1 << np.arange(params.planes))


def _find_tile_matches(tile: pa.Table, params: LshParams) -> pa.Table:
    tile, left, right = split_tile(tile)
    unit_vectors = normalize_vectors(as_matrix(tile["embedding"]).astype(np.float64))[0]
    previous_buckets = as_matrix(tile["earlier_cells"])
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))

    for a, b in find_candidate_pairs(unit_vectors, left, right, params):
        is_new = (previous_buckets[a] != previous_buckets[b]).all(axis=1)
        a, b = a[is_new], b[is_new]
        (rows, row_idx), (columns, column_idx) = np.unique(
            a, return_inverse=True
        ), np.unique(b, return_inverse=True)
        is_match = (unit_vectors[rows] @ unit_vectors[columns].T)[
            row_idx, column_idx
        ] >= params.min_cosine
        a, b = a[is_match], b[is_match]
        np.add.at(match_counts, a, copies[b])
        np.add.at(match_counts, b, copies[a])
        components = label_components(len(tile), components[a], components[b])[
            components
        ]
    matches = pa.table(
        {
            "id": ids,
            "vector": tile["vector"],
            "partners": match_counts,
            "reaches": ids[components],
        }
    )
    return matches.filter(match_counts > 0)


def find_candidate_pairs(
    unit_vectors: np.ndarray, queries: slice, targets: slice, params: LshParams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, target) row index pairs that meet the collision threshold, with query < target."""
    projections = (
        np.random.default_rng(2).standard_normal(
            (NUM_PROJECTIONS, unit_vectors.shape[1])
        )
        @ unit_vectors.T
    )
    positions = np.arange(
        targets.stop - targets.start, dtype=np.min_scalar_type(2 * len(unit_vectors))
    )
    windows = []
    for projected in projections:
        order = np.argsort(projected[targets])
        ranks = np.empty_like(positions)
        ranks[order] = positions
        sorted_values = projected[targets][order]
        lower = np.searchsorted(
            sorted_values, projected[: queries.stop] - params.half_window, "left"
        )
        upper = np.searchsorted(
            sorted_values, projected[: queries.stop] + params.half_window, "right"
        )
        windows.append(
            (ranks, lower.astype(ranks.dtype), (upper - lower).astype(ranks.dtype))
        )

    for start in range(queries.start, queries.stop, _COLLISION_BATCH_SIZE):
        stop = min(start + _COLLISION_BATCH_SIZE, queries.stop)
        offset = max(start - targets.start, 0)
        collisions = np.zeros((stop - start, len(positions) - offset), np.uint8)
        for ranks, lower, width in windows:
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            collisions += (
                ranks[offset:] - lower[start:stop, None] < width[start:stop, None]
            ).view(np.uint8)
        a, b = np.divmod(
            np.flatnonzero(collisions >= params.min_collisions), collisions.shape[1]
        )
        a, b = a + start, b + targets.start + offset
        yield a[a < b], b[a < b]
