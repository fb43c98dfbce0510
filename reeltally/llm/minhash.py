"""Compute shingle sets and b-bit MinHash signatures for texts, with b = 8 (one byte per permutation)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reeltally.llm.words import (
    binary_array,
    segment_bounds,
    chunks,
    segment_positions,
    segment_sums,
    split_words,
)

# Small enough to keep a chunk's hashes in the CPU cache across all permutations.
_CHUNK_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_sketches(
    texts: DataFrame, shingle_words: int, num_permutations: int
) -> DataFrame:
    """Return the shingle set's ``size``, 128-bit ``digest`` and ``signature`` for each (``id``, ``text``) row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, bounds in _iter_shingle_sets(batches, shingle_words):
            signatures = _compute_signatures(hashes, bounds, num_permutations)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(bounds.tolist())
            ]
            yield pa.record_batch(
                {
                    "id": ids,
                    "size": np.diff(bounds),
                    "digest": digests,
                    "signature": signatures,
                }
            )

    return texts.mapInArrow(
        sketch_batches, "id bigint, size bigint, digest binary, signature binary"
    )


def compute_shingle_sets(
    texts: DataFrame, shingle_words: int, num_permutations: int
) -> DataFrame:
    """Return the ``signature`` and ``shingles`` (packed ascending 64-bit hashes) for each (``id``, ``text``) row."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, bounds in _iter_shingle_sets(batches, shingle_words):
            signatures = _compute_signatures(hashes, bounds, num_permutations)
            yield pa.record_batch(
                {
                    "id": ids,
                    "signature": signatures,
                    "shingles": binary_array(hashes, bounds),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "id bigint, signature binary, shingles binary"
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows in chunks(batch["text"], _CHUNK_BYTES):
            yield batch["id"][rows], *_deduplicate_hashes(
                *_hash_shingles(batch["text"][rows], shingle_words)
            )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the bounds between texts. A text with too few words forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that shingles never span two texts.
    padded = np.zeros(len(words.codes) + shingle_words * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_words * words.owners] = word_hashes[
        words.codes
    ]
    shingle_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        shingle_hashes = _mix_bits(
            shingle_hashes ^ padded[offset : offset + len(shingle_hashes)]
        )

    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    return shingle_hashes[
        np.repeat(starts, counts) + segment_positions(counts)
    ], segment_bounds(counts)


def _deduplicate_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return hashes[is_new[:-1]], segment_bounds(segment_sums(is_new[:-1], bounds))


def _compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> pa.Array:
    non_empty = np.flatnonzero(np.diff(bounds))
    keys = hashes.astype(np.uint32)
    starts = bounds[non_empty]
    multipliers = (
        _mix_bits(
            _mix_bits(np.arange(1, num_permutations + 1, dtype=np.uint64))
        ).astype(np.uint32)
        | 1
    )
    min_hashes = np.zeros((len(bounds) - 1, num_permutations), np.uint64)
    for column, multiplier in enumerate(multipliers):
        min_hashes[non_empty, column] = np.minimum.reduceat(keys * multiplier, starts)
    return binary_array(
        _mix_bits(min_hashes).astype(np.uint8).ravel(),
        np.arange(len(bounds)) * num_permutations,
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
