"""Connected components of an edge list.

While there are too many edges for one task, each node is merged into the neighbour with the lowest hash, which
contracts the graph by a constant factor regardless of topology. Skew from high-degree nodes is not a problem, as each
iteration uses only aggregations and joins that Spark can split. A single task labels the remaining graph in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable
from reeltally.operators.joins import skew_join

MAX_LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> StagedTable:
    """Map each ``id`` in a two-column edge list to its ``component``, identified by the lowest reachable ID."""
    graph = _deduplicate_edges(links)
    labels = _labels(graph, 0)
    if graph.count <= MAX_LINKS_PER_TASK:
        return labels
    min_ids_df = labels.rows.groupBy("component").agg(F.min("id").alias("least"))
    components = StagedTable(
        skew_join(labels.rows, min_ids_df, "component").select(
            "id", F.col("least").alias("component")
        )
    )
    labels.discard()
    return components


def with_component(rows: DataFrame, components: StagedTable) -> DataFrame:
    """Add the ``component`` of each row's ``id``. An ID with no edges forms its own component."""
    return rows.join(components.lookup, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def label_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``count - 1`` with their lowest reachable node, given edges between ``a`` and ``b``."""
    parents = np.arange(count)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents


def _deduplicate_edges(links: DataFrame) -> StagedTable:
    edges_df = links.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return StagedTable(
        edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _labels(graph: StagedTable, iteration: int) -> StagedTable:
    """Label each node with a representative ID shared by its whole component, and discard ``graph``."""
    if graph.count <= MAX_LINKS_PER_TASK:
        labels = StagedTable(
            graph.rows.coalesce(1).mapInArrow(
                _label_in_memory, "id bigint, component bigint"
            )
        )
        graph.discard()
        return labels

    a, b = (
        F.struct(
            F.xxhash64(endpoint, F.lit(iteration)).alias("draw"),
            F.col(endpoint).alias("id"),
        )
        for endpoint in "ab"
    )
    candidates_df = graph.rows.select(
        F.explode(F.array("a", "b")).alias("id"), F.least(a, b).alias("offer")
    )
    leaders = StagedTable(
        candidates_df.groupBy("id").agg(F.min("offer")["id"].alias("leader"))
    )
    edges_df = graph.rows
    for endpoint in "ab":
        edges_df = edges_df.join(
            leaders.lookup.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    contracted = _deduplicate_edges(edges_df.select("leader_a", "leader_b"))
    graph.discard()

    leader_labels = _labels(contracted, iteration + 1)
    joined_df = leaders.rows.join(
        leader_labels.lookup.toDF("leader", "component"), "leader", "left"
    )
    labels = StagedTable(
        joined_df.select("id", F.coalesce("component", "leader").alias("component"))
    )
    leaders.discard()
    leader_labels.discard()
    return labels


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        ids, nodes = np.unique(
            np.concatenate([edges["a"], edges["b"]]).astype(np.int64),
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[label_components(len(ids), *np.split(nodes, 2))],
            }
        )
