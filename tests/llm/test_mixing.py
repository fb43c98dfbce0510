"""Tests for source mixing, using cases small enough to verify by hand. All text is synthetic."""

import random
from collections import Counter

import pytest

from reeltally.llm.mixing import SourceMixture, named_weights, cyclic_weights
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_shortfall_until_all_targets_are_feasible(spark):
    rows = [
        (1, "w " * 10, "Z"),
        (2, "w\n" * 200, "a"),
        (3, "w\t" * 690, "b"),
        (4, " ", "é"),
        (5, "w " * 100, None),
    ]
    mixture = SourceMixture(
        create_df(spark, SOURCE_DOC_SCHEMA, [*rows, (6, None, "b"), (None, "", "b")]),
        cyclic_weights([5, 2, 1]),
    )
    # "Z" and "é" reach their caps first, then the null source. "a" and "b" split the remaining budget.
    expected = [
        ("Z", 10, 30.0),
        ("a", 200, 670 * 2 / 3),
        ("b", 690, 670 / 3),
        ("é", 0, 0.0),
        (None, 100, 300.0),
    ]
    assert_same_rows(
        mixture.sources.select("source", "source_size", "target"), expected
    )
    allocations = {
        row[0]: row[1:]
        for row in collect_rows(mixture.shares().select("doc_id", "size", "copies"))
    }
    assert [allocations[doc_id] for doc_id in (1, 4, 5)] == [(10, 3), (0, 0), (100, 3)]
    assert allocations[6][0] == allocations[None][0] == 0


def test_mixture_approximates_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), "web" if doc_id % 4 else "books")
        for doc_id in range(2_000)
    ]
    rows += [rows[0], (5_000, "w " * 100_000, "unwanted")]
    docs = with_conflicting_columns(
        create_df(spark, SOURCE_DOC_SCHEMA, rows), "size", "rate", "seed", "copies"
    )
    mixture, repartitioned_mixture = (
        SourceMixture(df, named_weights({"web": 1, "books": 1}), scale=0.3)
        for df in (docs, docs.repartition(5))
    )
    mixed_rows = collect_rows(mixture.documents())
    assert_same_rows(repartitioned_mixture.documents(), mixed_rows)
    assert mixture.documents().columns == docs.columns and {
        row[3:] for row in mixed_rows
    } == {("extra",) * 4}

    target_size = 0.3 * sum(len(text) / 2 for _, text, _ in rows) / 2
    for source, expected_copy_counts in (("web", {1}), ("books", {1, 2})):
        assert sum(
            len(row[1]) / 2 for row in mixed_rows if row[2] == source
        ) == pytest.approx(target_size, rel=0.01)
        assert (
            set(
                Counter(
                    row[0] for row in mixed_rows if row[2] == source and row[0]
                ).values()
            )
            == expected_copy_counts
        )
    assert_same_rows(
        mixture.shares().groupBy("doc_id").sum("copies").filter("`sum(copies)` > 0"),
        count_copies_by_id(mixed_rows),
    )


def count_copies_by_id(rows):
    return Counter(row[0] for row in rows).items()


def test_empty_input_returns_empty_mixture(spark):
    mixture = SourceMixture(
        create_df(spark, SOURCE_DOC_SCHEMA, []), cyclic_weights([1])
    )
    assert collect_rows(mixture.documents()) == collect_rows(mixture.shares()) == []
