"""Group near-duplicate documents using a Hamming join on MinHash signatures and exact shingle set verification.

1. Deduplicate documents with identical shingle sets, regardless of how many there are.
2. Assign the signatures to buckets with :mod:`reeltally.llm.hamming`.
3. Compare each bucket member with the bucket's leader. This links most duplicates in linear time.
4. Verify the remaining candidate pairs, skipping those that are already connected.

The result is the same as verifying every candidate pair. To avoid shuffling shingle sets once per pair, documents
with close signatures are co-located in a bounded-size partition (the ``home`` column), and each set is replicated once
to every partition in which it has candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import hamming, minhash
from reeltally.llm.components import connected_components, with_component
from reeltally.llm.staging import StagedTable
from reeltally.llm.tiles import TILE_KEYS, block_count, replicate_to_tiles, split_tile
from reeltally.llm.words import segment_bounds
from reeltally.operators.joins import skew_join

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SIGNATURE_LAYOUT = hamming.SignatureLayout()
DOCUMENTS_PER_HOME = 500
SHINGLES_PER_PARTITION = 500_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    layout: hamming.SignatureLayout = SIGNATURE_LAYOUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their word shingles is at least ``min_similarity``, ignoring
    ASCII case. There are no false positives. The default layout misses 1 in 2,500 pairs at a similarity of exactly
    0.8, and under one in a million at 0.85; a lower threshold needs shorter chunks or more allowed errors.

    A text with too few words forms a single shingle, and long texts are never truncated. Null and blank texts are
    never linked. Neither are rows with a null id, which are kept and have no component. Rows with the same id count as
    one vertex in the graph. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketches = StagedTable(
        minhash.compute_sketches(texts, shingle_words, layout.signature_bytes)
    )
    can_link = (F.col("size") > 0) & F.col("id").isNotNull()
    by_shingle_set = sketches.rows.filter(can_link).groupBy(
        "digest", "size", "signature"
    )
    representatives = StagedTable(
        by_shingle_set.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    duplicate_digests = representatives.rows.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("original")
    )
    exact_pairs = skew_join(
        sketches.rows.filter(can_link).select("id", "digest"),
        duplicate_digests,
        "digest",
    ).select("id", "original")
    similar_pairs = _find_similar_pairs(
        texts, representatives, shingle_words, min_similarity, layout
    )
    components = connected_components(exact_pairs.union(similar_pairs))
    representatives.discard()
    return with_component(sketches.rows, components).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups` with all their columns, deduplicated on id and text."""
    groups = near_duplicate_groups(docs, shingle_words, min_similarity).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = StagedTable(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    keep_flags = affected_ids.lookup
    unaffected_docs = docs.join(
        keep_flags, docs["doc_id"] == keep_flags["doc_id"], "left_anti"
    )
    if not affected_ids.metrics["repeated"]:
        return unaffected_docs
    duplicate_id_docs = docs.join(
        keep_flags,
        (docs["doc_id"] == keep_flags["doc_id"]) & keep_flags["kept"],
        "left_semi",
    )
    return unaffected_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def _find_similar_pairs(
    texts: DataFrame,
    representatives: StagedTable,
    shingle_words: int,
    min_similarity: float,
    layout: hamming.SignatureLayout,
) -> DataFrame:
    """Return id pairs that yield the same connected components as verifying every pair of close signatures."""
    buckets = hamming.build_candidate_buckets(representatives, layout)
    leader_pairs = StagedTable(hamming.close_leaders(buckets.rows, layout))
    partitions = _assign_partitions(
        buckets.rows.groupBy("id").agg(F.max("size").alias("size")), leader_pairs.rows
    )

    def verify_candidates(
        candidate_partitions: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        routes = StagedTable(
            candidate_partitions.distinct()
            .join(assignments, "id")
            .withColumnRenamed("home", "block")
        )
        candidate_texts = texts.join(routes.lookup, "id", "left_semi").distinct()
        shingle_sets = minhash.compute_shingle_sets(
            candidate_texts, shingle_words, layout.signature_bytes
        ).filter(F.length("shingles") > 0)
        tiles = replicate_to_tiles(
            shingle_sets.join(routes.lookup, "id"), F.array("partner_home")
        )
        edges = StagedTable(
            tiles.groupBy(*TILE_KEYS).applyInArrow(
                _make_tile_verifier(layout, min_similarity), "a bigint, b bigint"
            )
        )
        routes.discard()
        return edges.rows

    # Also route each paired document to its own partition, so this pass resolves all pairs within a partition.
    endpoints = F.explode(F.array("id", "leader"))
    endpoint_pairs = (
        leader_pairs.rows.withColumn("guest", endpoints)
        .withColumn("host", endpoints)
        .select("guest", "host")
    )
    candidate_partitions = (
        endpoint_pairs.toDF("id", "host")
        .join(partitions.lookup.toDF("host", "partner_home"), "host")
        .drop("host")
    )
    initial_components = connected_components(
        verify_candidates(
            candidate_partitions, partitions.lookup.withColumn("component", F.col("id"))
        )
    )

    assignments = StagedTable(with_component(partitions.rows, initial_components))
    members = StagedTable(buckets.rows.join(assignments.lookup, "id"))
    remaining_edges = verify_candidates(
        hamming.find_candidate_partitions(members.rows, layout), assignments.lookup
    )
    for table in (buckets, leader_pairs, partitions, assignments, members):
        table.discard()
    return initial_components.rows.union(remaining_edges)


def _assign_partitions(members: DataFrame, candidate_pairs: DataFrame) -> StagedTable:
    """Assign each ``id`` a partition (``home``), co-locating connected candidates and splitting large components."""
    components = connected_components(candidate_pairs)
    component_members = with_component(members.select("id", "size"), components)
    num_partitions = F.greatest(
        block_count(F.count("*"), DOCUMENTS_PER_HOME),
        block_count(F.sum("size"), SHINGLES_PER_PARTITION),
    )
    with_counts = skew_join(
        component_members,
        component_members.groupBy("component").agg(num_partitions.alias("homes")),
        "component",
    )
    partitions = StagedTable(
        with_counts.select(
            "id",
            F.xxhash64("component", F.pmod(F.xxhash64("id"), "homes")).alias("home"),
        )
    )
    components.discard()
    return partitions


def _make_tile_verifier(
    layout: hamming.SignatureLayout, min_similarity: float
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that verifies a tile's candidate pairs on full shingle sets and returns a spanning forest."""
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator().as_integer_ratio()
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile, left, right = split_tile(tile)
        ids = tile["id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        shingle_sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        unique_shingles, codes = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets = np.split(codes, segment_bounds(sizes)[1:-1])
        signatures = layout.matrix(tile["signature"])

        edges = [np.empty((0, 2), np.int64)]
        in_current_set = np.zeros(len(unique_shingles), bool)
        for row, is_close in enumerate(
            layout.closeness(signatures[left], signatures[right])
        ):
            candidates = right.start + np.flatnonzero(
                is_close & (components[right] != components[row])
            )
            candidates = candidates[candidates > row]
            if not len(candidates):
                continue
            in_current_set[shingle_sets[row]] = True
            is_shared = in_current_set[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_current_set[shingle_sets[row]] = False
            intersection_sizes = np.add.reduceat(
                is_shared, segment_bounds(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                intersection_sizes * denominator
                >= (sizes[row] + sizes[candidates] - intersection_sizes) * numerator
            ]
            if len(matches):
                matched_components = np.unique(components[matches])
                edges.append(
                    np.column_stack(
                        [np.full(len(matched_components), ids[row]), matched_components]
                    )
                )
                components[np.isin(components, matched_components)] = components[row]
        return pa.table(dict(zip("ab", np.concatenate(edges).T, strict=True)))

    return verify_tile
