"""Helpers that build small test DataFrames for the corpus operators. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOC_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "an be co da en fi go ha in jo ka le mi no pa re so tu".split()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_sentences: int = 6) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names conflict with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *conflicting_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, DOC_SCHEMA, rows).coalesce(2), *conflicting_columns
    )


def create_embeddings_df(
    spark: SparkSession, rows: Sequence[Sequence], *conflicting_columns: str
) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.table(
        [[row[column] for row in rows] for column in (0, 1)], schema=schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).coalesce(2), *conflicting_columns
    )


def find_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the minimum ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
