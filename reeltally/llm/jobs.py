"""Jobs that run the operators on a data folder of ``NAME.parquet`` tables."""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import quality, toxicity
from reeltally.llm.embedding_duplicates import embedding_groups
from reeltally.llm.html_extraction import extract_main_text
from reeltally.llm.mixing import SourceMixture, cyclic_weights
from reeltally.llm.near_duplicates import near_duplicate_groups
from reeltally.llm.neighbours import OneBitIndex
from reeltally.llm.packing import pack_documents
from reeltally.llm.quotations import format_conversations, link_replies

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(
    spark: SparkSession, folder: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return each document's word count, source target and sampled word count for a mixture the size of the corpus."""
    shares = SourceMixture(
        read_table(spark, folder, "documents"), cyclic_weights(weights)
    ).shares()
    sampled_words = F.col("size") * F.col("copies")
    return shares.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95, and mark the first of each group as kept."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    score = toxicity.ToxicityModel(docs, labels.filter(~_is_holdout())).score(
        F.col("text")
    )
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scores = quality.QualityModel(docs, labels.filter(~_is_holdout())).scores(docs)
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), scores.alias("scores")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "scores.*",
        (F.col("scores.score") >= quality.THRESHOLD).alias("kept"),
    )


def group_near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents that share 80% of their shingles, and mark the first of each group as kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words)


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations as training text, in reply order and with quoted text removed."""
    return format_conversations(
        link_replies(read_table(spark, folder, "conversations"))
    )


def pack_sequences(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each segment."""
    return pack_with_checksums(
        read_table(spark, folder, "documents"), tokenizer_file
    ).drop("token_ids")


def pack_with_checksums(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed segments, each with the CRC-32 of its token ids encoded as little-endian 32-bit integers.

    The tokenizer defaults to ``TOKENIZER_NAME`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    @F.arrow_udf("bigint")
    def compute_checksum(token_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        segments = zip(
            (packed.as_buffer() for packed in token_ids),
            lengths.to_pylist(),
            strict=True,
        )
        id_arrays = (
            np.frombuffer(packed, f"<u{len(packed) // length}")
            for packed, length in segments
        )
        return pa.array(
            [zlib.crc32(ids.astype("<u4")) for ids in id_arrays], pa.int64()
        )

    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    segments = pack_documents(docs, tokenizer_file, EOS_TOKEN_ID)
    crc = compute_checksum("token_ids", "length").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def find_neighbours(
    spark: SparkSession, folder: str, query_every: int = 20, nearest: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return OneBitIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), nearest
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, along with its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
