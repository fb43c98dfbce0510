"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.staging import StagedTable


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for up to ``limit`` documents sampled by hash, with a broadcast hint.

    Null labels are ignored. If a document has multiple labels, the maximum is used.
    """
    doc_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col) > 0).alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    return F.broadcast(
        StagedTable(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        ).rows
    )
