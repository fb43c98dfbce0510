"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity. All text is synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from reeltally.llm import components, hamming, near_duplicates, staging
from reeltally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from reeltally.llm.staging import StagedTable
from reeltally.llm.words import WORD_PATTERN
from tests.llm.support import find_components, documents, generate_words
from tests.support import assert_same_rows, create_df, collect_rows

CONFLICTING_COLUMNS = ("id", "size", "digest", "component", "kept", "count")


def shingles(text, shingle_size):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_deduplicate(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = find_components({doc_id for doc_id, _ in doc_shingles}, edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


@pytest.fixture(scope="module")
def corpus():
    """A large cluster spanning the similarity threshold, a transitive chain, exact duplicates, and edge cases."""
    rng = random.Random(0)
    base_words, chain_words, long_doc_words = (
        generate_words(rng, count) for count in (100, 400, 60_000)
    )

    def replace_random_words(words, num_edits):
        edit_indices = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}" if index in edit_indices else word
            for index, word in enumerate(words)
        ]

    texts = [" ".join(replace_random_words(base_words, i % 6)) for i in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(generate_words(rng, 30) + base_words[:50]) for _ in range(30)]
    texts += [
        " ".join(long_doc_words),
        " ".join(replace_random_words(long_doc_words, 100)),
        " ".join(long_doc_words[:30_000]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "two one",
        "École",
        "école",
    ]
    texts += [
        "a\N{NO-BREAK SPACE}b",
        "a b",
        "p q r s t u v",
        "p q r s t u v w",
        "z z z z",
        "z z z z z z",
    ]
    rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts, strict=True))
    return [*rows, rows[3], (None, texts[0]), (None, None)]


def test_groups_match_brute_force(spark, corpus):
    assert_same_rows(
        near_duplicate_groups(documents(spark, corpus, *CONFLICTING_COLUMNS), 4),
        brute_force_deduplicate(corpus, 4),
    )


def test_groups_match_brute_force_when_task_and_broadcast_limits_are_exceeded(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_HOME", 5)
    monkeypatch.setattr(hamming, "SIGNATURES_PER_BLOCK", 12)
    monkeypatch.setattr(components, "MAX_LINKS_PER_TASK", 100)
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    assert_same_rows(
        near_duplicate_groups(documents(spark, corpus), 5),
        brute_force_deduplicate(corpus, 5),
    )


def test_groups_match_brute_force_without_bucket_leader_matches(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(hamming, "SIGNATURES_PER_BLOCK", 12)
    monkeypatch.setattr(
        hamming,
        "close_leaders",
        lambda buckets, *_: buckets.select("id", "leader").limit(0),
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, corpus[100:]), 4),
        brute_force_deduplicate(corpus[100:], 4),
    )


@pytest.mark.parametrize(
    "layout",
    [hamming.SignatureLayout(4, 3, 1), hamming.SignatureLayout(2, 5, 2)],
    ids=str,
)
def test_signatures_within_max_hamming_distance_share_a_bucket(spark, layout):
    signatures = np.random.default_rng(0).choice(
        np.array([0, 1, 200, 255], np.uint8), (60, layout.signature_bytes)
    )
    table = StagedTable(
        create_df(
            spark, "id bigint, signature binary", enumerate(map(bytes, signatures))
        )
    )
    buckets = hamming.build_candidate_buckets(table, layout).rows.select("leader", "id")
    candidate_pairs = set(
        collect_rows(
            buckets.join(buckets.toDF("leader", "other"), "leader")
            .drop("leader")
            .distinct()
        )
    )
    distances = (signatures[:, None] != signatures).sum(axis=2)
    expected_pairs = set(
        map(tuple, np.argwhere(np.triu(distances <= layout.max_distance, 1)).tolist())
    )
    assert (
        len(expected_pairs) > 100
        and expected_pairs <= candidate_pairs
        and len(candidate_pairs) < 60 * 60
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(1), 80))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, None),
        (8, None),
        (9, "other"),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, *CONFLICTING_COLUMNS))
    assert_same_rows(
        deduplicated_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows[2:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_contraction_finds_components_of_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_LINKS_PER_TASK", 20)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(999, node) for node in range(500, 700)]
        + [(-4, -3), (-3, -4)]
    )
    actual = components.connected_components(
        create_df(spark, "x bigint, y bigint", edges)
    )
    assert_same_rows(
        actual.rows,
        find_components({node for edge in edges for node in edge}, edges).items(),
    )
