"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing.

The packing plan is built from the length histogram alone, so its size depends on the sequence length rather than the
corpus size. It specifies how many sequences use each pattern of lengths. The n-th piece of a given length is then
assigned to the n-th slot of that length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable
from reeltally.llm.tokenization import worker_encoder
from reeltally.llm.words import binary_array, segment_bounds, chunks, segment_positions

SEQUENCE_TOKENS = 4096

_SLICES_PER_PARTITION = 2


class PackingPattern(NamedTuple):
    """A layout of ``tokens`` tokens in ``runs`` of (piece length, piece count), used ``sequences`` times."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack its pieces into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. Each piece has ``doc_id``, its ``start`` in the document, its
    ``length``, the document's ``doc_tokens``, its ``token_ids`` (packed little-endian, two bytes each if the
    vocabulary allows it and four otherwise), a 0-based ``sequence_id`` and its ``offset`` in that sequence.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces no pieces. ``tokenizer_path`` is read only on the calling
    machine.
    """
    pieces = StagedTable(
        _pieces(
            docs, Path(tokenizer_path).read_text(encoding="utf-8"), end_id, capacity
        )
    ).rows
    # Safe to collect: at most one row per length, up to the capacity.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _build_pattern_slots(
        docs.sparkSession, shortest_pack_first(histogram, capacity)
    )
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter(
            (slot_index >= 0) & (slot_index < F.col("sequences") * F.col("repeats"))
        )
        .select(
            *pieces.columns,
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("repeats"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_index % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed, unpadded ``token_ids`` and the start ``offsets`` of its pieces."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("of")
    )
    token_ids = F.aggregate(
        "of.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return grouped.select(
        "sequence_id", token_ids.alias("token_ids"), F.col("of.offset").alias("offsets")
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest sequence, starting new sequences only when none has room.

    Each length adds at most two patterns, so there are at most ``2 * capacity`` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].tokens + length <= capacity:
                shortest = heapq.heappop(patterns)
                repeats = 1
                num_sequences = min(shortest.sequences, remaining)
                if num_sequences < shortest.sequences:
                    heapq.heappush(
                        patterns,
                        shortest._replace(sequences=shortest.sequences - num_sequences),
                    )
            else:
                shortest = PackingPattern(0, (), 0)
                repeats = min(capacity // length, remaining)
                num_sequences = remaining // repeats
            runs = dict(shortest.runs)
            runs[length] = runs.get(length, 0) + repeats
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.tokens + length * repeats,
                    tuple(runs.items()),
                    num_sequences,
                ),
            )
            remaining -= num_sequences * repeats
    return sorted(patterns, reverse=True)


def _pieces(
    docs: DataFrame, tokenizer_definition: str, end_id: int, capacity: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_definition)
        for batch in batches:
            for rows in chunks(batch["text"]):
                token_ids, token_counts = encoder.encode(batch["text"][rows])
                token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
                doc_tokens = token_counts + 1
                piece_counts = -(-doc_tokens // capacity)
                doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
                starts = segment_positions(piece_counts) * capacity
                lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "token_ids": binary_array(token_ids, segment_bounds(lengths)),
                    }
                )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` per length. To avoid skew, frequent lengths are ranked in slices and then offset."""
    spark = pieces.sparkSession
    slice_budget = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    fractions = {
        length: max(count / total_pieces, count * length / total_tokens)
        for length, count in histogram.items()
    }
    slice_counts = [
        (length, math.ceil(fraction * slice_budget))
        for length, fraction in fractions.items()
    ]

    # Salt with the file row index, which distributes even identical rows and is stable across reads.
    salted = pieces.withColumn(
        "draw", F.xxhash64("doc_id", "start", "_metadata.row_index")
    )
    sliced = salted.join(
        F.broadcast(_create_bigint_df(spark, ["length", "slices"], slice_counts)),
        "length",
    )
    sliced = sliced.withColumn("slice", F.pmod("draw", "slices"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    # Safe to broadcast: at most one row per length, plus twice the slice budget.
    slice_offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "start", "token_ids")
    )
    return sliced.join(F.broadcast(slice_offsets), ["length", "slice"]).withColumn(
        "rank", F.col("before") + rank_in_slice - 1
    )


def _build_pattern_slots(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Return one row per run of each pattern, with the run's starting rank, sequence id and offset."""
    rows, next_rank, next_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            rank = next_rank.get(length, 0)
            rows.append(
                (length, repeats, pattern.sequences, rank, next_sequence, offset)
            )
            next_rank[length] = rank + repeats * pattern.sequences
            offset += length * repeats
        next_sequence += pattern.sequences
    return _create_bigint_df(
        spark,
        [
            "length",
            "repeats",
            "sequences",
            "first_rank",
            "first_sequence",
            "first_offset",
        ],
        rows,
    )


def _create_bigint_df(
    spark: SparkSession, columns: list[str], rows: list[tuple[int, ...]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
