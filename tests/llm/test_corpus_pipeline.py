"""Tests for each corpus pipeline stage, using sample documents and edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from reeltally.llm.jobs import read_table
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

CONFLICTING_COLUMNS = "id size count kept score label features rate seed target source_size start length rank offset".split()

# All text is synthetic, including the toxic and spam examples.
_rng = random.Random(0)
CLEAN_ROWS = [(doc_id, generate_prose(_rng), "en", "web") for doc_id in range(40)]
TOXIC_ROWS = [
    (doc_id, f"{generate_prose(_rng)} nitwit", "en", "web") for doc_id in range(40, 60)
]
SPAM_ROWS = [
    (doc_id, f"BUY $$$ {doc_id} | " * 30, "en", "web") for doc_id in range(60, 80)
]
LONG_ROW = (100, generate_prose(_rng, 5_000), "en", "books")
BLANK_ROWS = [
    (101, None, "en", "web"),
    (102, "", "en", "web"),
    (None, None, None, None),
]
NULL_METADATA_ROWS = [
    (None, CLEAN_ROWS[1][1], "en", "web"),
    (103, generate_prose(_rng), None, None),
]
DUPLICATE_ROWS = [CLEAN_ROWS[0], (104, *CLEAN_ROWS[0][1:])]
ROWS = [
    *CLEAN_ROWS,
    *TOXIC_ROWS,
    *SPAM_ROWS,
    LONG_ROW,
    *BLANK_ROWS,
    *NULL_METADATA_ROWS,
    *DUPLICATE_ROWS,
]


@pytest.fixture(scope="module")
def apply(spark, tmp_path_factory):
    """A function that runs a stage on rows, adding columns that conflict with the operators' internal columns."""
    folder = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row not in SPAM_ROWS), int(row in TOXIC_ROWS))
        for row in [*CLEAN_ROWS, *TOXIC_ROWS, *SPAM_ROWS]
    ]
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )

    def run_stage(stage, rows):
        docs = create_df(
            spark, "doc_id bigint, text string, lang string, source string", rows
        ).coalesce(2)
        result = stage(
            spark, with_conflicting_columns(docs, *CONFLICTING_COLUMNS), str(folder)
        ).toArrow()
        if stage is corpus_pipeline.pack:
            return collect_rows(
                result.select(["doc_id", "start", "length", "doc_tokens"])
            )
        assert result.column_names == [*docs.columns, *CONFLICTING_COLUMNS]
        assert all(
            set(row) == {"extra"}
            for row in collect_rows(result.select(CONFLICTING_COLUMNS))
        )
        return collect_rows(result.select(docs.columns))

    return run_stage


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(apply, stage):
    assert apply(stage, []) == []


def test_toxicity_filter_removes_only_toxic_rows(apply):
    assert_same_rows(
        apply(corpus_pipeline.remove_toxic, ROWS),
        [row for row in ROWS if row not in TOXIC_ROWS],
    )


def test_quality_filter_removes_spam_and_keeps_null_metadata_and_duplicate_rows(apply):
    row_counts = Counter(apply(corpus_pipeline.remove_low_quality, ROWS))
    assert row_counts >= Counter(
        [*CLEAN_ROWS, LONG_ROW, *NULL_METADATA_ROWS, *DUPLICATE_ROWS]
    ) and row_counts.keys().isdisjoint(SPAM_ROWS)
    assert row_counts[BLANK_ROWS[0]] == row_counts[BLANK_ROWS[1]]


def test_removes_duplicates_and_keeps_blank_and_null_id_rows(apply):
    assert_same_rows(
        apply(corpus_pipeline.remove_near_duplicates, ROWS),
        ROWS[: -len(DUPLICATE_ROWS)],
    )


def test_mixing_includes_null_source_and_samples_duplicates_identically(apply):
    row_counts = Counter(apply(corpus_pipeline.mix, ROWS))
    assert row_counts.keys() <= set(ROWS) and all(
        count <= 3 * ROWS.count(row) for row, count in row_counts.items()
    )
    assert row_counts[NULL_METADATA_ROWS[1]] == 3 and row_counts[CLEAN_ROWS[0]] % 2 == 0


def test_packing_preserves_all_documents_and_tokens(apply):
    chunks = apply(corpus_pipeline.pack, ROWS)
    first_chunks = [
        (doc_id, doc_tokens) for doc_id, start, _, doc_tokens in chunks if start == 0
    ]
    assert Counter(doc_id for doc_id, _ in first_chunks) == Counter(
        row[0] for row in ROWS
    )
    assert sum(length for _, _, length, _ in chunks) == sum(
        doc_tokens for _, doc_tokens in first_chunks
    )
    assert {(101, 1), (102, 1), (None, 1)} <= set(first_chunks)


def test_each_stage_transforms_previous_stage_output(spark, sample_data, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, folder):
            stage_inputs[name] = docs.toArrow()
            return stage(session, docs, folder)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, sample_data.path)
    assert list(stage_inputs) == [
        "toxicity",
        "quality",
        "near_duplicates",
        "mixing",
        "packing",
    ]
    assert all(
        table.column_names == stage_inputs["toxicity"].column_names
        for table in stage_inputs.values()
    )

    raw_ids, non_toxic_ids, high_quality_ids, deduplicated_ids, mixed_ids = (
        table["doc_id"].to_pylist() for table in stage_inputs.values()
    )
    assert (
        set(raw_ids)
        > set(non_toxic_ids)
        > set(high_quality_ids)
        > set(deduplicated_ids)
        > set(mixed_ids)
    )
    labels = collect_rows(
        read_table(spark, sample_data.path, "labels").select(
            "doc_id", "quality", "toxic"
        )
    )
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    flagged_ids = {row[0] for row in labels} - clean_ids
    assert len(clean_ids.intersection(high_quality_ids)) >= 0.98 * len(clean_ids)
    assert len(flagged_ids.intersection(high_quality_ids)) <= 0.05 * len(flagged_ids)
    assert len(set(stage_inputs["mixing"]["text"].to_pylist())) == len(deduplicated_ids)
    assert max(Counter(mixed_ids).values()) in (2, 3)
    assert Counter(
        doc_id
        for (doc_id,) in collect_rows(chunks.filter("start = 0").select("doc_id"))
    ) == Counter(mixed_ids)
