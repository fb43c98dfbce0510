"""Tests for URL rules on hand-written cases and boosted trees on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm.boosting import BoostedTrees
from reeltally.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, entropy
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_query_plan, collect_rows

PAGE_SCHEMA = "page_id bigint, url string"
RULES = [
    Rule(ALLOW, "test"),
    Rule(ALLOW, "a.test", "/en/"),
    Rule(BLOCK, "a.test", "/en/"),
    Rule(ALLOW, "www.a.test", "/en/"),
]


def create_labelled_df(spark, rows):
    return create_df(spark, "url string, blocked int", rows).withColumn(
        "blocked", F.col("blocked") == 1
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlFilter(create_labelled_df(spark, [(None, 1), ("http://a.test/", None)]))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    long_path = "/en/" + "é1" * 100_000
    cases = {
        "http://A.Test/en/x?q=/#f": ("a.test", "/en/x", "a.test/en/", BLOCK),
        "https://m.www.a.test/en/": ("m.www.a.test", "/en/", "www.a.test/en/", ALLOW),
        "https://nota.test/en/": ("nota.test", "/en/", "test/", ALLOW),
        "https://a.test/EN/": ("a.test", "/EN/", "test/", ALLOW),
        f"https://a.test{long_path}": ("a.test", long_path, "a.test/en/", BLOCK),
        "x://a.test?to=http://b.test/": ("a.test", "", None, ALLOW),
        "://É.invalid:80/a\nb": ("É.invalid:80", "/a\nb", None, ALLOW),
        "a.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    classified_df = untrained.judge(
        with_conflicting_columns(
            create_df(spark, PAGE_SCHEMA, rows), "host", "rule", "key_1"
        ),
        RULES,
    )
    assert_same_rows(
        classified_df.drop("block_score"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
    assert not any(
        operator in get_query_plan(classified_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_empty_input_returns_no_verdicts(spark, untrained):
    assert collect_rows(untrained.judge(create_df(spark, PAGE_SCHEMA, []))) == []


def test_trees_generalize_to_unseen_hosts_from_lexical_and_suffix_features(spark):
    rng = random.Random(0)

    def generate_example():
        subdomain, page = generate_words(rng, 2)
        suffix = rng.choice(["good.test"] * 3 + ["junk.test"])
        is_generated = rng.random() < 0.2
        subdomain = f"{rng.getrandbits(48):x}" if is_generated else f"{subdomain}{page}"
        return f"https://{subdomain}.{suffix}/{page}?id={rng.randrange(99)}", int(
            is_generated or suffix == "junk.test"
        )

    training = [generate_example() for _ in range(800)]
    held_out = [generate_example() for _ in range(300)]
    classified_df = UrlFilter(create_labelled_df(spark, training)).judge(
        create_df(spark, PAGE_SCHEMA, enumerate(url for url, _ in held_out))
    )
    verdicts = collect_rows(classified_df.select("page_id", "verdict"))
    assert (
        np.mean(
            [
                (verdict == BLOCK) == held_out[page_id][1]
                for page_id, verdict in verdicts
            ]
        )
        >= 0.98
    )


def test_trees_learn_feature_interaction(spark):
    grid_df = spark.range(400).selectExpr(
        "id % 20 AS x", "id div 20 AS y", "(id % 20 > 4) != (id div 20 > 14) AS label"
    )
    model = BoostedTrees.fit(grid_df, ["x", "y"], "label", trees=2, depth=2)
    assert grid_df.where((model.probability() > 0.5) != F.col("label")).isEmpty()


def test_entropy_is_in_bits_per_character(spark):
    expected = {"": 0.0, "aaa": 0.0, "ab": 1.0, "aab🍿": 1.5}
    assert_same_rows(
        create_df(spark, "text string", zip(expected)).select(
            "text", entropy(F.col("text"))
        ),
        expected.items(),
    )
