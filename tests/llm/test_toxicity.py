"""Toxicity scoring tests on held-out and obfuscated texts. All texts, including the insults, are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reeltally.llm.deobfuscation import build_lattice
from reeltally.llm.jobs import read_table, score_toxicity
from reeltally.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic
from tests.llm.support import documents, generate_prose
from tests.support import assert_same_rows, create_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("nitwit", "useless", "buffoon")


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) rows in which every fifth text is toxic."""
    rng = random.Random(0)
    return [
        (doc_id, f"{generate_prose(rng)} {'' if doc_id % 5 else INSULTS[doc_id % 3]}")
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    return create_df(spark, LABEL_SCHEMA, [*label_rows, (0, 1), (205, None), (None, 1)])


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return ToxicityModel(documents(spark, corpus), labels)


def test_learns_only_insults_as_cues(model):
    assert {cue for cue, weights in model.cues.items() if weights.max() > 0.1} == {
        f"{word} " for word in INSULTS
    }


def test_learns_all_insults_in_large_vocabulary(spark):
    """These synthetic words and their stems produce nearly 2,000 candidate cues."""
    rng = random.Random(2)
    insults = [
        "".join(letters) + "zuvwuqx"
        for letters in itertools.product("bdfgkl", "aeiouy", "qvwxzc")
    ]
    texts = [
        f"{generate_prose(rng, 2)} {word}" for word in [*insults * 8, *[""] * 8_000]
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < 8 * len(insults))) for doc_id in range(len(texts))],
    )
    fitted_model = ToxicityModel(documents(spark, enumerate(texts)), labels_df)
    scores = collect_rows(
        documents(spark, enumerate(insults)).select(fitted_model.score(F.col("text")))
    )
    assert sum(score > THRESHOLD for (score,) in scores) == len(insults)


def test_training_drops_near_duplicates_but_keeps_texts_sharing_a_passage(spark):
    """A single toxic text yields no cues, so the base rate gives the document count after deduplication."""
    rng = random.Random(3)
    shared_passage = generate_prose(rng, 10)
    toxic_text = generate_prose(rng, 40)
    texts = [f"{shared_passage} {generate_prose(rng)}" for _ in range(60)] + [
        toxic_text,
        toxic_text,
        *(f"{toxic_text} {word}" for word in INSULTS),
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id >= 60)) for doc_id in range(len(texts))],
    )
    fitted_model = ToxicityModel(documents(spark, enumerate(texts)), labels_df)
    assert not fitted_model.cues and round(1 / fitted_model.base_rate) - 1 == 61


def test_decoder_restores_obfuscated_words_and_preserves_plain_words(model):
    cases = {
        "N1tw1t!": "nitwit",
        "u$ele$$, buff00n": "useless buffoon",
        "you n i t w i t there": "you nitwit there",
        "b.u.f.f.o.o.n n-1-t-w-!-t": "buffoon nitwit",
        "buuuffoooooon uselesssss": "buffoon useless",
        "n i t w i t b u f f o o n": "nitwit buffoon",
        "nitwit$$$ n*twit###": "nitwit nitwit",
        "In 1984, (Zoë) paid 1 2 3": "in 1984 zoë paid 1 2 3",
        "n i": "n i",
        "t w": "t w",
        "... ": "",
        None: "",
    }
    assert model.deobfuscator.decoder().restore_texts(
        pa.array(list(cases))
    ).to_pylist() == list(cases.values())


def test_decoder_fixes_doubled_letters_and_split_words_within_each_text(model):
    cases = {
        "nittwit usseless buffoonn": "nitwit useless buffoon",
        "so nit wit so": "so nitwit so",
        "use le ss buf f00n": "useless buffoon",
        "useless buffoon": "useless buffoon",
        "nit": "nit",
        "wit": "wit",
    }
    assert model.deobfuscator.decoder().restore_texts(
        pa.array(list(cases))
    ).to_pylist() == list(cases.values())


@pytest.mark.parametrize("texts", [[None], ["", " "], ["a"]])
def test_decoder_handles_null_blank_and_single_letter_batches(model, texts):
    restored = model.deobfuscator.decoder().restore_texts(pa.array(texts, pa.string()))
    assert restored.to_pylist() == [(text or "").strip() for text in texts]


def test_decoder_preserves_words_in_unobfuscated_corpus(model, corpus):
    restored = model.deobfuscator.decoder().restore_texts(
        pa.array([text for _, text in corpus])
    )
    assert restored.to_pylist() == [
        text.lower().replace(".", "").strip() for _, text in corpus
    ]


@pytest.mark.parametrize("span", ["n1tw1t", "b-u-f-f", "h@@l3", "a b 0 1", "reee$0"])
def test_decoder_finds_minimum_cost_path(model, span):
    decoder = model.deobfuscator.decoder()

    def compute_path_cost(path):
        context, total = " ", 0.0
        for output, channel_cost in path:
            context, model_cost = decoder.step(context, output)
            total += channel_cost + model_cost
        return total

    best_path = min(itertools.product(*build_lattice(span)), key=compute_path_cost)
    assert decoder.cheapest_path(span) == "".join(output for output, _ in best_path)


def test_detects_single_obfuscated_insult_at_end_of_long_text(spark, model):
    long_text = generate_prose(random.Random(1), 20_000)
    texts = [f"{long_text} u s 3 l 3 s s", long_text, "", None]
    scores = dict(
        collect_rows(
            documents(spark, enumerate(texts)).select(
                "doc_id", model.score(F.col("text"))
            )
        )
    )
    assert 1 > scores[0] > THRESHOLD > scores[1] and scores[2] == scores[
        3
    ] == pytest.approx(model.base_rate)


def test_filter_keeps_non_toxic_and_edge_case_rows_with_all_columns(
    spark, corpus, labels
):
    edge_case_rows = [corpus[1], (None, "plain"), (900, None), (901, "")]
    filtered_df = drop_toxic(
        documents(spark, [*corpus, *edge_case_rows, corpus[0]], "score", "label"),
        labels,
    )
    assert_same_rows(
        filtered_df,
        [
            (*row, "extra", "extra")
            for row in [*(row for row in corpus if row[0] % 5), *edge_case_rows]
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "nitwit"), (2, None)]], ids=["no documents", "no labels"]
)
def test_filter_keeps_all_rows_without_training_data(spark, rows):
    assert_same_rows(
        drop_toxic(documents(spark, rows), create_df(spark, LABEL_SCHEMA, [])), rows
    )


def test_held_out_f1_score_meets_threshold(spark, sample_data):
    scored_df = score_toxicity(spark, sample_data.path).join(
        read_table(spark, sample_data.path, "labels"), "doc_id"
    )
    outcomes = collect_rows(scored_df.filter("held_out").select("toxic", "predicted"))
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85
