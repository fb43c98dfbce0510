"""Document quality features, split into word-level content features and page-level layout and metadata features."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.words import chunks, segment_sums, split_words

# Each of these columns, if present, is hashed into CATALOG_BUCKETS buckets.
CATALOG_COLUMNS = ("source", "lang")
CATALOG_BUCKETS = 32

_SENTENCE_PUNCTUATION = b".,;:?"
_MARKUP = b"|#*$%&<>{}[]=_~^!\\"


def catalog_buckets(docs: DataFrame) -> Column:
    values = (
        F.col(name) if name in docs.columns else F.lit("") for name in CATALOG_COLUMNS
    )
    return F.array(
        *(F.pmod(F.xxhash64(value), F.lit(CATALOG_BUCKETS)) for value in values)
    )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return content and layout feature matrices with one row per untruncated text. Nulls are treated as empty."""
    content = np.concatenate(
        [_extract_content_features(texts[chunk]) for chunk in chunks(texts)]
    )
    codec = pa.Codec("zstd", 1)
    layout = np.array(
        [_layout(text.as_py() or b"", codec) for text in texts.cast(pa.binary())]
    )
    return content.astype(np.float32), layout.astype(np.float32)


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute word-level features for each text.

    The features are mean word length; the fractions of alphabetic, uppercase, short and consecutively repeated
    words; the repetition rate of the most frequent word; and lexical diversity.
    """
    words = split_words(texts)
    word_counts = np.maximum(words.counts, 1)
    stripped = pc.utf8_trim(words.vocabulary, ".,;:?\"'()")
    lengths = pc.utf8_length(stripped).to_numpy()
    is_alpha = pc.utf8_is_alpha(stripped).to_numpy(zero_copy_only=False)
    is_uppercase = pc.utf8_is_upper(stripped).to_numpy(zero_copy_only=False) & (
        lengths > 1
    )
    word_features = (
        np.minimum(lengths, 30),
        is_alpha,
        is_uppercase,
        is_alpha & (lengths <= 3),
    )

    vocabulary_size = max(len(words.vocabulary), 1)
    doc_word_keys = words.owners * vocabulary_size + words.codes
    unique_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
    doc_indices = unique_keys // vocabulary_size
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, doc_indices, frequencies - 1)
    return np.column_stack(
        [
            *(
                segment_sums(values[words.codes], words.bounds) / word_counts
                for values in word_features
            ),
            segment_sums(np.diff(doc_word_keys, prepend=-1) == 0, words.bounds)
            / word_counts,
            max_repeats / word_counts,
            np.log1p(np.bincount(doc_indices, minlength=len(texts)))
            / np.log1p(word_counts),
        ]
    )


def _layout(page: bytes, codec: pa.Codec) -> tuple[float, ...]:
    """Compute size, line length, duplicate line fraction, compression ratio, and punctuation and markup density."""
    size, lines = len(page) + 1, page.split(b"\n")
    return (
        math.log(size),
        math.log(size / len(lines)),
        1 - len(set(lines)) / len(lines),
        len(codec.compress(page)) / (size + 16),
        *(
            (len(page) - len(page.translate(None, chars))) / size
            for chars in (_SENTENCE_PUNCTUATION, _MARKUP)
        ),
    )
