"""Helpers for vectors stored as Spark array columns and processed as NumPy matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.numbers import is_finite


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite component."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(
        has_no_nulls & is_finite(low) & is_finite(high) & ((low != 0) | (high != 0)),
        F.lit(False),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_by_dimension(
    batch: pa.RecordBatch,
) -> list[tuple[pa.RecordBatch, np.ndarray]]:
    """Group a batch by ``embedding`` dimension, returning each group's rows and its float64 embedding matrix."""
    dimensions = batch["embedding"].value_lengths().to_numpy()
    groups = (
        batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
    )
    return [
        (group, as_matrix(group["embedding"]).astype(np.float64)) for group in groups
    ]


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow. Zero vectors stay zero."""
    scales = np.abs(vectors).max(axis=1)
    scaled = vectors / np.where(scales > 0, scales, 1)[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / np.maximum(norms, 1)[:, None], scales * norms
