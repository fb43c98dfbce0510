"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also contains the labels
table. Every stage except the last preserves its input columns, regardless of their names. All stages process the full
text without truncation and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.jobs import SOURCE_WEIGHTS, pack_with_checksums, read_table
from reeltally.llm.mixing import SourceMixture, cyclic_weights
from reeltally.llm.near_duplicates import drop_near_duplicates
from reeltally.llm.quality import drop_low_quality
from reeltally.llm.staging import StagedTable
from reeltally.llm.toxicity import drop_toxic
from reeltally.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose deobfuscated text is classified as toxic.

    The score depends only on the text, so duplicate rows are all kept or all dropped. Null or empty text is scored
    as having no toxicity cues.
    """
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being low quality is strictly greater than 0.5.

    Null text is treated as empty, and a null source or language as a separate category. Duplicate rows are all kept
    or all dropped.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    The document with the lowest ID in each group is kept. Rows with the same ID and text are reduced to one. Rows
    with null or blank text or a null ID are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``.

    The null source is ordered last. Null or blank text counts as zero words but is sampled like the rest of its
    source; sources with no words are excluded. Duplicate rows are counted separately but share one sampling decision.
    """
    return SourceMixture(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document copy and assign each chunk of token IDs a sequence and an offset.

    Null or empty text produces only the end token. Duplicate rows and rows with a null ID are packed normally.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            staged_table = scope.keep(StagedTable(stage(spark, docs, sf_dir)))
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    return docs
