"""Quality scoring tests on held-out documents. All texts are synthetic."""

import random

import numpy as np
import pytest

from reeltally.llm.jobs import read_table, score_quality
from reeltally.llm.quality import QualityModel, drop_low_quality
from tests.llm.support import (
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"


def test_co_training_generalizes_to_unlabelled_sources(spark):
    """Low-quality texts are uppercase, which only the content view sees. Unlabelled texts come from unseen sources."""
    rng = random.Random(0)
    sources = {
        (True, False): "wiki",
        (True, True): "news",
        (False, False): "farm",
        (False, True): "new farm",
    }
    rows = [
        (
            doc_id,
            generate_prose(rng) if is_good else generate_prose(rng).upper(),
            sources[is_good, doc_id >= 200],
        )
        for doc_id, is_good in enumerate([True, True, False] * 300)
    ]
    docs_df = create_df(spark, SOURCE_DOC_SCHEMA, rows).coalesce(2)
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 3 < 2)) for doc_id in range(200)]
    )

    def compute_metadata_accuracy(model):
        scored_df = docs_df.filter("doc_id >= 200").select(
            "doc_id", model.scores(docs_df)["metadata_score"]
        )
        return np.mean(
            [
                (score > 0.5) == (doc_id % 3 < 2)
                for doc_id, score in collect_rows(scored_df)
            ]
        )

    baseline, co_trained = (
        QualityModel(docs_df, labels_df, exchanges=rounds) for rounds in (0, 2)
    )
    assert (
        compute_metadata_accuracy(baseline) < 0.8
        and compute_metadata_accuracy(co_trained) > 0.98
    )
    assert co_trained.pseudo_labels["metadata"] > 300


def test_filter_drops_low_quality_documents_and_preserves_columns(spark):
    rng = random.Random(1)
    good_rows = [
        (doc_id, generate_prose(rng, rng.randint(1, 30)), rng.choice(["web", None]))
        for doc_id in range(200)
    ]
    bad_rows = [
        (doc_id, " | ".join(generate_words(rng, rng.randint(9, 300))), "web")
        for doc_id in range(200, 260)
    ]
    good_rows += [
        good_rows[0],
        (None, generate_prose(rng), None),
        (300, generate_prose(rng, 20_000), "web"),
    ]
    blank_rows = [(400, None, None), (401, "", "web")]
    labels = [
        *((doc_id, int(doc_id < 200)) for doc_id in range(0, 260, 2)),
        (0, 1),
        (201, None),
        (None, 0),
    ]

    docs_df = with_conflicting_columns(
        create_df(spark, SOURCE_DOC_SCHEMA, good_rows + bad_rows + blank_rows).coalesce(
            2
        ),
        "score",
        "label",
        "content",
    )
    filtered_rows = collect_rows(
        drop_low_quality(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert_same_rows(
        [row for row in filtered_rows if row[1]],
        [(*row, "extra", "extra", "extra") for row in good_rows],
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), ([(1, "| | |"), (2, None)], []), ([(1, "a"), (2, "")], [(1, 1)])],
)
def test_filter_keeps_all_rows_without_negative_labels(spark, rows, labels):
    assert_same_rows(
        drop_low_quality(
            documents(spark, rows), create_df(spark, LABEL_SCHEMA, labels)
        ),
        rows,
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_data):
    scored_df = score_quality(spark, sample_data.path).join(
        read_table(spark, sample_data.path, "labels"), "doc_id"
    )
    labels, scores = np.array(
        collect_rows(scored_df.filter("held_out").select("quality", "score"))
    ).T
    assert (
        np.mean((scores >= 0.5) == labels) >= 0.97
        and np.mean((scores - labels) ** 2) < 0.02
    )
