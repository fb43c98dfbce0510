"""Dictionary-encode the words in texts, so a task processes each distinct word once rather than per occurrence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null or blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_bounds(words.value_lengths().fill_null(0)),
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``chunk_bytes`` each, to bound a task's memory use.

    Unused Arrow memory is released after the last chunk, since Spark reuses the worker for later stages.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1)).tolist()
    yield from (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def segment_bounds(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    bounds = segment_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros(len(is_nonempty), np.int64)
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each segment."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
