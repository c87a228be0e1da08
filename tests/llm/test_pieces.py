"""Tests comparing chunked tokenization with SentencePiece's whole-text encoding."""

import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm.piece_lattice import viterbi_states
from starloom.llm.pieces import decode, default_model_path, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    add_conflicting_columns,
)

# Appending this trainer spec to a model file makes SentencePiece load its vocabulary as a unigram model.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


def texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("theinar", "=-", "a ", "ааб", "漢😀e\n")
    ]
    pattern_texts = [
        " " * 333,
        " lead",
        "trail ",
        "=" * 301,
        "ab" * 200,
        "<s></s><unk><0x41>" * 5,
        "internationalization" * 20,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *pattern_texts,
        *(prose(seed, 5 * seed) for seed in range(20)),
    ]


@pytest.mark.parametrize("chunk_chars", [32, 45, 16_384])
def test_encoding_matches_sentencepiece_and_round_trips(spark, chunk_chars):
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    expected = [text or "" for text in texts()]
    rows = (
        decode(encode(make_docs_df(spark, enumerate(texts())), chunk_chars=chunk_chars))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == tokenizer.encode(expected)
    assert [row.text for row in rows] == expected


def test_unigram_encoding_finds_highest_scoring_path(spark, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        Path(default_model_path()).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    samples = [
        "the" + "".join(random.Random(seed).choices("theinar", k=300))
        for seed in range(10)
    ]
    for row in encode(
        make_docs_df(spark, enumerate(samples)), str(model_path), chunk_chars=32
    ).collect():
        assert tokenizer.decode(row.ids) == samples[row.doc_id]
        assert sum(tokenizer.get_score(row.ids)) == sum(
            tokenizer.get_score(tokenizer.encode(samples[row.doc_id]))
        )


def test_encodes_very_long_text_without_broadcasts(large_scale):
    text = prose(1, 150_000) + "n" * 40_000
    ids = encode(make_docs_df(large_scale, [(1, text)])).first().ids
    assert ids == SentencePieceProcessor(model_file=default_model_path()).encode(text)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, prose(1, 40)),
        (None, prose(1, 40)),
        (None, prose(2, 40)),
        (1, "short"),
        (1, "short"),
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "IDS", "chunk", "others", "_filler0"
    )
    decoded_rows = decode(encode(docs_df, chunk_chars=50)).collect()
    assert sorted((row.text, row.doc_id) for row in decoded_rows) == sorted(
        (text, doc_id) for doc_id, text in rows
    )
    assert {(row.chunk, row.others, row["odd.name"]) for row in decoded_rows} == {
        ("clash",) * 3
    }
    assert decode(encode(docs_df.filter("doc_id = 7"))).collect() == []


def test_decode_handles_special_ids_invalid_ids_and_partial_utf8(spark):
    id_lists = [
        None,
        [],
        [1, 2],
        [-1, 10**6, None, 0],
        [3 + 0xC3],
        [3 + 0xC3, 3 + 0xA9],
    ]
    decoded_df = decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "", "", "�", "é"]


@pytest.mark.parametrize("count", range(1, 7))
def test_viterbi_matches_exhaustive_search(count):
    rng = np.random.default_rng(count)
    state_counts = rng.integers(1, 4, count + 1)
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, pairwise(states), strict=True)
        )

    assert tuple(viterbi_states(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )
