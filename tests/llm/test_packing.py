"""Sequence packing tests, using an exact round trip to the tokenizer's IDs. All texts are synthetic."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import tokenization
from reeltally.llm.jobs import pack_with_checksums
from reeltally.llm.packing import (
    PackingPattern,
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from reeltally.llm.tokenization import TextEncoder
from tests.llm.support import documents, generate_prose, tokenizer_path
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_CHARACTERS = "aE sS'.,!1 \n\t\r\x0b\x1c\x85\xa0ΣİßÅ한🍿\N{COMBINING ACUTE ACCENT}\N{HANGUL JONGSEONG KIYEOK}\x00"


def reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(40)))
        for _ in range(3_000)
    ]
    texts += [None, "", " ", "<|endoftext|> it's", generate_prose(rng, 50)]
    ids, counts = TextEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("remembered_bytes", [0, 5_000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    texts = [
        None,
        *(generate_prose(rng, 3) for _ in range(20)),
        "",
        "\xa0",
        EDGE_CASE_CHARACTERS,
    ] * 2
    encoder = TextEncoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    actual = [encoder.encode(pa.array([text], pa.string())) for text in texts]
    assert [(ids.tolist(), *counts) for ids, counts in actual] == [
        (ids, len(ids)) for ids in reference_token_ids(texts)
    ]


@settings(max_examples=200)
@given(
    histogram=st.dictionaries(
        st.integers(1, 32), st.integers(1, 50) | st.integers(1, 10**12)
    )
)
def test_patterns_cover_each_chunk_exactly_once(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for token_count, runs, sequence_count in patterns:
        assert token_count == sum(length * repeats for length, repeats in runs) <= 32
        packed_counts.update(
            {length: repeats * sequence_count for length, repeats in runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_packing_prefers_shortest_sequence_and_groups_equal_length_chunks():
    assert shortest_pack_first({7: 1, 6: 1, 2: 1}, 10) == [
        PackingPattern(8, ((6, 1), (2, 1)), 1),
        PackingPattern(7, ((7, 1),), 1),
    ]
    assert shortest_pack_first({3: 7}, 10) == [
        PackingPattern(9, ((3, 3),), 2),
        PackingPattern(3, ((3, 1),), 1),
    ]


def test_documents_round_trip_with_high_packing_efficiency(spark):
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randrange(12)) for _ in range(300)] + [
        None,
        "",
        generate_prose(rng, 2_000),
    ]
    rows = [*enumerate(texts), *[(7, texts[7])] * 150, (None, texts[1])]
    docs_df = documents(spark, rows, "length", "start", "rank", "offset")
    chunks_df = pack_documents(docs_df, tokenizer_path(), end_id=2, capacity=128)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u2").tolist()
        for sequence_id, ids, _ in collect_rows(assemble_sequences(chunks_df))
    }

    actual = [
        (doc_id, start, doc_tokens, sequences[sequence_id][offset : offset + length])
        for doc_id, start, length, doc_tokens, _, sequence_id, offset in collect_rows(
            chunks_df
        )
    ]
    ids_with_eos = [[*ids, 2] for ids in reference_token_ids(text for _, text in rows)]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 128])
        for (doc_id, _), ids in zip(rows, ids_with_eos, strict=True)
        for start in range(0, len(ids), 128)
    ]
    assert_same_rows(actual, expected)
    sizes = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(sizes) == 128 and sum(sizes) == sum(
        map(len, ids_with_eos)
    ) > 0.97 * 128 * len(sizes)


def test_chunk_checksum_uses_uint32_token_ids(spark):
    ids = [*reference_token_ids(["Two words"])[0], 2]
    expected = [(1, 0, len(ids), zlib.crc32(np.array(ids, "<u4")), len(ids), 0, 0)]
    assert (
        collect_rows(
            pack_with_checksums(documents(spark, [(1, "Two words")])).drop("token_ids")
        )
        == expected
    )


def test_empty_input_returns_no_chunks(spark):
    assert collect_rows(pack_with_checksums(documents(spark, []))) == []
