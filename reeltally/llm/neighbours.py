"""Maximum inner product search using randomly rotated one-bit codes (based on RaBitQ: Gao and Long, 2024).

Each vector's residual from the centroid is normalised, randomly rotated and quantised to its sign bits. Together with
two scalars, the residual's norm and its alignment with those signs, the bits give an unbiased estimate of any inner
product and an error bound. A vector is rescored exactly only if its upper bound reaches the exact scores of the top
estimates.

The index is hash-partitioned into shards and the queries into blocks. Each task searches one shard for one block, so
neither side has to fit in memory, and emits only its local top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable
from reeltally.llm.tiles import block_range
from reeltally.llm.vectors import (
    as_matrix,
    group_by_dimension,
    normalize_vectors,
    is_valid_vector,
)
from reeltally.llm.words import binary_array, segment_positions
from reeltally.operators.ranking import top_n_per_group

MIN_CODE_BITS = 256
ERROR_DEVIATIONS = 3.0
VECTORS_PER_SHARD = 8_000
QUERIES_PER_BLOCK = 8_000

_QUERY_BATCH_SIZE = 64
_COMPONENTS_PER_BATCH = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


class OneBitIndex:
    """An index of every valid ``embedding``, keyed by ``vec_id``.

    Vectors that are null, empty or zero, contain a null or non-finite component, or have a null id are excluded from
    both the index and the queries. For duplicate ids, the vector that sorts first is used. Other columns are ignored.
    """

    def __init__(self, embeddings: DataFrame) -> None:
        vectors = StagedTable(_get_valid_embeddings(embeddings))
        centroids = self.centroids = _compute_centroids(vectors.rows)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group, matrix in group_by_dimension(batch):
                    yield _encode(group, matrix - centroids[matrix.shape[1]])

        schema = f"{vectors.rows.schema.toDDL()}, code binary, length double, alignment double"
        self._entries = StagedTable(vectors.rows.mapInArrow(encode_batches, schema))
        vectors.discard()

    @property
    def entries(self) -> DataFrame:
        """The index rows: ``vec_id``, ``embedding``, bit-packed ``code``, and scalar ``length`` and ``alignment``."""
        return self._entries.rows

    def search(
        self, queries: DataFrame, k: int, num_stddevs: float = ERROR_DEVIATIONS
    ) -> DataFrame:
        """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product. Each query is compared with all vectors of the same dimension except the
        one with its own id; if there are fewer than ``k``, all are returned. Ties go to the smaller id. An empty index
        or query set produces an empty result. Error bounds are ``num_stddevs`` standard deviations wide; at 3, the
        probability of missing a true neighbour is at most 1 in 700.
        """
        valid_queries = StagedTable(_get_valid_embeddings(queries))
        centroids = self.centroids
        num_shards = max(math.ceil(self._entries.count / VECTORS_PER_SHARD), 1)
        num_blocks = max(math.ceil(valid_queries.count / QUERIES_PER_BLOCK), 1)

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            match_tables = (
                _search_shard(block, shard, centroids, k, num_stddevs)
                if len(block) and len(shard)
                else ()
            )
            return pa.concat_tables([_build_match_table([], [], []), *match_tables])

        tile_keys = ["dimension", "shard", "block"]
        query_side = _partition_and_replicate(
            valid_queries.rows, ("block", num_blocks), ("shard", num_shards)
        ).groupBy(*tile_keys)
        index_side = _partition_and_replicate(
            self.entries, ("shard", num_shards), ("block", num_blocks)
        ).groupBy(*tile_keys)
        matches = query_side.cogroup(index_side).applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )
        ranked = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        return ranked.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )


class InnerProductEstimator:
    """Estimates inner products with index entries of the same dimension, using only their codes and scalars."""

    def __init__(self, entries: pa.Table, centroid: np.ndarray) -> None:
        self._centroid = centroid
        self._rotation = _rotation(len(centroid))
        codes = np.frombuffer(b"".join(entries["code"].to_pylist()), np.uint8).reshape(
            len(entries), -1
        )
        self._signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        norms = entries["length"].to_numpy()
        alignments = entries["alignment"].to_numpy()
        num_bits = self._signs.shape[1]
        self._factors = norms / alignments / math.sqrt(num_bits)
        stddevs = (
            norms
            * np.sqrt(np.maximum(1 - alignments**2, 0) / (num_bits - 1))
            / alignments
        )
        self._deviations = stddevs + _ROUNDING_TOLERANCE * np.abs(centroid).sum()

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimate and a bound on its error's standard deviation for each (query, entry) pair."""
        unit_vectors, norms = normalize_vectors(queries)
        projections = (unit_vectors @ self._rotation).astype(np.float32) @ self._signs.T
        estimates = (queries @ self._centroid)[:, None] + norms[
            :, None
        ] * self._factors * projections
        return estimates, norms[:, None] * self._deviations


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_embeddings = embeddings.filter(
        is_valid_vector(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    return valid_embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _compute_centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Return the mean vector for each embedding size."""
    components = vectors.select(
        F.size("embedding").alias("dimension"), F.posexplode("embedding")
    )
    centroids: dict[int, np.ndarray] = {}
    for dimension, position, mean in (
        components.groupBy("dimension", "pos").avg("col").collect()
    ):
        centroids.setdefault(dimension, np.zeros(dimension))[position] = mean
    return centroids


def _rotation(dimension: int) -> np.ndarray:
    """Return a fixed random isometry into one dimension per code bit. More bits than components reduce the error."""
    num_bits = max(MIN_CODE_BITS, math.ceil(dimension / 64) * 64)
    return np.linalg.qr(
        np.random.default_rng(3).standard_normal((num_bits, dimension))
    )[0].T


def _encode(rows: pa.RecordBatch, residuals: np.ndarray) -> pa.RecordBatch:
    unit_vectors, norms = normalize_vectors(residuals)
    rotated = unit_vectors @ _rotation(residuals.shape[1])
    codes = np.packbits(rotated > 0, axis=1)
    alignments = np.where(
        norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]), 1.0
    )
    encoded = rows.append_column(
        "code", binary_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])
    )
    return encoded.append_column("length", pa.array(norms)).append_column(
        "alignment", pa.array(alignments)
    )


def _partition_and_replicate(
    vectors: DataFrame, partition_by: tuple[str, int], replicate_across: tuple[str, int]
) -> DataFrame:
    """Hash-partition one side of the search and replicate it to every partition of the other side."""
    return vectors.select(
        "*",
        F.size("embedding").alias("dimension"),
        F.pmod(F.xxhash64("vec_id"), F.lit(partition_by[1])).alias(partition_by[0]),
        F.explode(block_range(F.lit(replicate_across[1]))).alias(replicate_across[0]),
    )


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    centroids: dict[int, np.ndarray],
    k: int,
    num_stddevs: float,
) -> Iterator[pa.Table]:
    ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    estimator = InnerProductEstimator(shard, centroids[vectors.shape[1]])
    # Probe one extra vector, since the query itself may be among the top estimates.
    num_probes = min(k + 1, len(ids))
    for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        queries = as_matrix(batch["embedding"]).astype(np.float64)
        estimates, stddevs = estimator(queries)
        rows = np.repeat(np.arange(len(queries)), num_probes)
        top_columns = np.argpartition(-estimates, num_probes - 1, axis=1)[
            :, :num_probes
        ].ravel()
        thresholds = (
            _inner_products(queries, rows, vectors, top_columns)
            .reshape(-1, num_probes)
            .min(axis=1)
        )

        needs_rescoring = estimates + num_stddevs * stddevs >= thresholds[:, None]
        needs_rescoring[rows, top_columns] = True
        rows, columns = np.nonzero(needs_rescoring & (query_ids[:, None] != ids))
        scores = _inner_products(queries, rows, vectors, columns)
        candidates = np.flatnonzero(scores >= thresholds[rows])
        order = candidates[
            np.lexsort(
                (ids[columns[candidates]], -scores[candidates], rows[candidates])
            )
        ]
        top_k = order[segment_positions(np.bincount(rows[order])) < k]
        yield _build_match_table(
            query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]
        )


def _inner_products(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair. Unlike a matrix product, this gives equal vectors bit-identical scores."""
    scores = np.empty(len(rows))
    batch_size = max(_COMPONENTS_PER_BATCH // queries.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = (queries[rows[pairs]] * vectors[columns[pairs]]).sum(axis=1)
    return scores


def _build_match_table(
    query_ids: np.ndarray | list, ids: np.ndarray | list, scores: np.ndarray | list
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, ids, scores], schema=schema)
