"""Multi-index similarity join on the byte-wise Hamming distance between signatures.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer than
``chunks * (errors + 1)`` bytes have a chunk with at most ``errors`` differing bytes. A key is generated by masking
each combination of that many bytes in a chunk, so two such signatures are guaranteed to share a key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable
from reeltally.llm.tiles import TILE_KEYS, block_count, block_range, replicate_to_tiles
from reeltally.llm.words import segment_bounds
from reeltally.operators.joins import skew_join

SIGNATURES_PER_BLOCK = 1_000

_SAMPLE_SIZE = 20_000
_MIN_HOT_KEY_COUNT = 5
_COMPARISON_BATCH_SIZE = 16


@dataclass(frozen=True)
class SignatureLayout:
    """A signature layout of ``chunks`` chunks of ``chunk_bytes`` bytes, allowing ``errors`` mismatches per chunk."""

    chunks: int = 20
    chunk_bytes: int = 6
    errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.errors < self.chunk_bytes <= 7:
            raise ValueError("A chunk has at most 7 bytes, and more bytes than errors.")

    @property
    def signature_bytes(self) -> int:
        return self.chunks * self.chunk_bytes

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in bytes, at which signatures match and are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def matrix(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a byte matrix with one row per signature, padded to a multiple of 8 bytes."""
        matrix = np.zeros(
            (len(signatures), -(-self.signature_bytes // 8) * 8), np.uint8
        )
        packed = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
        matrix[:, : self.signature_bytes] = packed.reshape(-1, self.signature_bytes)
        return matrix

    def closeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs from two :meth:`matrix` results that are within ``max_distance``."""
        is_match = np.empty((len(left), len(right)), bool)
        for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
            rows = slice(start, start + _COMPARISON_BATCH_SIZE)
            mismatches = (left[rows, None] != right).view(np.uint64)
            is_match[rows] = (
                np.bitwise_count(mismatches).sum(axis=2, dtype=np.uint16)
                <= self.max_distance
            )
        return is_match


def build_candidate_buckets(
    signatures: StagedTable, layout: SignatureLayout
) -> StagedTable:
    """Assign (``id``, ``signature``) rows to buckets identified by ``leader``. Rows that share a key share a bucket.

    One id per key is chosen as its leader. Keys with the same leader are merged into one bucket, since their ids
    largely overlap. Keys that are frequent in a sample take their leader from the sample and need no grouping. This
    covers every key hot enough to cause skew, so the remaining keys can be grouped in a single shuffle.
    """
    sample = signatures.rows.filter(
        F.pmod(F.xxhash64("id"), F.lit(signatures.count // _SAMPLE_SIZE + 1)) == 0
    )
    key_counts = (
        _keys(sample, layout)
        .groupBy("key")
        .agg(F.min("id").alias("hot_leader"), F.count("*").alias("count"))
    )
    hot_keys = StagedTable(
        key_counts.filter(F.col("count") >= _MIN_HOT_KEY_COUNT).drop("count")
    )
    keys = _keys(signatures.rows, layout).join(hot_keys.lookup, "key", "left")
    is_hot = F.col("hot_leader").isNotNull()
    key_window = Window.partitionBy("key")
    salted = keys.withColumn(
        "key", F.when(is_hot, F.xxhash64("key", "id")).otherwise(F.col("key"))
    )
    with_id_range = salted.withColumns(
        {"first": F.min("id").over(key_window), "last": F.max("id").over(key_window)}
    )
    shared_keys = with_id_range.filter(is_hot | (F.col("first") < F.col("last")))
    members = shared_keys.select(
        F.coalesce("hot_leader", "first").alias("leader"), "id"
    ).distinct()
    buckets = StagedTable(members.join(signatures.rows, "id"))
    hot_keys.discard()
    return buckets


def close_leaders(buckets: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return ``id`` and ``leader`` for members within ``max_distance`` of their bucket's leader, in linear time."""

    @F.arrow_udf("boolean")
    def is_close(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (layout.matrix(left) != layout.matrix(right)).sum(axis=1)
            <= layout.max_distance
        )

    is_leader = F.col("id") == F.col("leader")
    leaders = buckets.filter(is_leader).select(
        "leader", F.col("signature").alias("leader_signature")
    )
    pairs = buckets.filter(~is_leader).join(leaders, "leader")
    return pairs.filter(is_close("signature", "leader_signature")).select(
        "id", "leader"
    )


def find_candidate_partitions(members: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return ``id`` and ``partner_home`` for ids with a match in both a different component and a different partition.

    ``members`` must include ``component`` and the partition column ``home``. Members of a bucket's largest component
    (``core``) are compared only with the other members, so buckets of already linked duplicates are cheap to process.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compare_tiles(batch, layout) for batch in batches)

    in_core = F.col("component") == F.col("core")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_core, other_blocks + F.pmod(F.xxhash64("id"), core_blocks)
    ).otherwise(F.pmod(F.xxhash64("id"), other_blocks))
    with_blocks = skew_join(
        members, StagedTable(_find_unresolved_buckets(members)).lookup, "leader"
    ).withColumn("block", block)
    tiles = replicate_to_tiles(
        with_blocks,
        block_range(
            F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
        ),
    )
    member = F.struct("block", "id", "component", "home", "signature")
    grouped = tiles.groupBy("leader", *TILE_KEYS).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    matches = grouped.mapInArrow(compare_batches, "id bigint, homes array<bigint>")
    # An id matches mostly the same partitions in all its buckets, so deduplicate the arrays before exploding them.
    by_id = matches.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_set("homes"))).alias("homes")
    )
    return by_id.select("id", F.explode("homes").alias("partner_home"))


def _keys(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    mask_positions = combinations(range(layout.chunk_bytes), layout.errors)
    masks = F.array(
        *(
            F.lit(sum(0xFF << 8 * pos for pos in positions)).cast("bigint")
            for positions in mask_positions
        )
    )
    starts = F.lit(list(range(1, layout.signature_bytes + 1, layout.chunk_bytes)))
    chunk = F.conv(
        F.hex(F.substring("signature", F.col("start"), layout.chunk_bytes)), 16, 10
    ).cast("bigint")
    return (
        signatures.select("id", "signature", F.explode(starts).alias("start"))
        .select("id", "start", chunk.alias("chunk"))
        .withColumn("mask", F.explode(masks))
        .select(
            F.xxhash64("start", "mask", F.col("chunk").bitwiseOR(F.col("mask"))).alias(
                "key"
            ),
            "id",
        )
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple components and partitions, with their largest component and block counts."""
    component_stats = members.groupBy("leader", "component").agg(
        F.count("*").alias("size"),
        F.min("home").alias("first_home"),
        F.max("home").alias("last_home"),
    )
    buckets = component_stats.groupBy("leader").agg(
        ((F.count("*") > 1) & (F.min("first_home") < F.max("last_home"))).alias(
            "is_open"
        ),
        F.max(F.struct("size", "component"))["component"].alias("core"),
        block_count(F.max("size"), SIGNATURES_PER_BLOCK).alias("core_blocks"),
        block_count(F.sum("size") - F.max("size"), SIGNATURES_PER_BLOCK).alias(
            "other_blocks"
        ),
    )
    return buckets.filter("is_open").drop("is_open")


def _compare_tiles(tiles: pa.RecordBatch, layout: SignatureLayout) -> pa.RecordBatch:
    """Return each ``id`` that has a match in these tiles, with the partitions (``homes``) of its matches."""
    members = tiles["members"].flatten()
    bounds = segment_bounds(tiles["members"].value_lengths()).tolist()
    blocks, ids, components, partitions = (
        members.field(name).to_numpy() for name in ("block", "id", "component", "home")
    )
    matrix = layout.matrix(members.field("signature"))
    partitions_by_id: defaultdict[int, set[int]] = defaultdict(set)
    for (start, stop), low, high in zip(
        pairwise(bounds), *(tiles[name].to_pylist() for name in TILE_KEYS), strict=True
    ):
        left = slice(start, start + blocks[start:stop].searchsorted(low, "right"))
        right = slice(start + blocks[start:stop].searchsorted(high), stop)
        is_candidate = (components[left, None] != components[right]) & (
            partitions[left, None] != partitions[right]
        )
        is_match = is_candidate & layout.closeness(matrix[left], matrix[right])
        for source, target, mask in (
            (left, right, is_match),
            (right, left, is_match.T),
        )[: 1 if low == high else 2]:
            for row in np.flatnonzero(mask.any(axis=1)):
                partitions_by_id[int(ids[source][row])].update(
                    partitions[target][mask[row]].tolist()
                )
    partition_lists = pa.array(
        [sorted(matched) for matched in partitions_by_id.values()], pa.list_(pa.int64())
    )
    return pa.record_batch(
        {"id": pa.array(list(partitions_by_id), pa.int64()), "homes": partition_lists}
    )
