"""Tests comparing exact substring deduplication with a brute-force reference that tracks every window seen."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import substring_dedup
from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.substring_dedup import remove_repeats, repeated_spans
from starloom.llm.suffix_runs import common_prefix_lengths, merge_runs
from tests.llm.brute_force import compute_substring_removals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    perturb_text,
    add_conflicting_columns,
)


def assert_matches_brute_force(docs_df, window, **dedup_options):
    rows = remove_repeats(docs_df, window, **dedup_options).collect()
    expected = compute_substring_removals(
        ((row.doc_id, row.text or "") for row in rows), window
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (
            row.n_bytes,
            row.n_removed,
            row.removed_spans,
            row.kept_bytes,
        ) == expected[row.doc_id, row.text or ""]
        assert row.kept_text == row.kept_bytes.decode(errors="ignore")


def corpus():
    rng, passage = random.Random(1), prose(0, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é" * 60 + "x" * 40,
        "©" + "é" * 49 + "ê",
        "\x00" * 250,
        "\x00" * 101,
    ]
    texts += [
        f"{prose(n, n)} {passage[n : 2 * n + 70]} {prose(-n, n % 7)}"
        for n in range(1, 90)
    ]
    texts += [perturb_text(prose(500, 400), seed, 6) for seed in range(10)]
    texts += [passage[:99], passage[:100], passage[:100], passage[:101]]
    return list(zip(rng.sample(range(-100, 1000), len(texts)), texts, strict=True))


def test_deduplication_matches_brute_force(spark):
    assert_matches_brute_force(make_docs_df(spark, corpus()), 100)


def test_multilevel_shuffle_matches_brute_force(large_scale):
    assert_matches_brute_force(
        make_docs_df(large_scale, corpus()), 100, bucket_bytes=4000, max_fan_out=3
    )


@pytest.mark.parametrize("window", [16, 23, 50])
def test_handles_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    blocks = ["".join(rng.choices("ab", k=window // 4)) for _ in range(4)]
    assert_matches_brute_force(
        make_docs_df(
            spark, ((n, "".join(rng.choices(blocks, k=n))) for n in range(70))
        ),
        window,
    )


def test_skew_handling_detects_hot_keys_and_stays_exact(spark, monkeypatch):
    hot_key_results = []
    find_hot_keys = substring_dedup._crowded_heads
    monkeypatch.setattr(
        substring_dedup,
        "_crowded_heads",
        lambda *args: hot_key_results.append(find_hot_keys(*args))
        or hot_key_results[0],
    )
    docs_df = make_docs_df(
        spark,
        (
            (n, f"{prose(n % 40, 3)} {prose(0, 16)} {prose(n, 3)}")
            for n in range(1, 800)
        ),
    )
    assert_matches_brute_force(docs_df, 100, bucket_bytes=5000)
    assert len(hot_key_results[0]) > 0


def test_merges_windows_of_frequent_passage_into_few_spans(spark):
    docs_df = make_docs_df(
        spark, ((n, f"{n:05} {prose(0, 80)} {n:05}") for n in range(3000))
    )
    texts_df = docs_df.selectExpr("doc_id AS doc", "0L AS variant", "text")
    assert (
        repeated_spans(texts_df, 100, bucket_bytes=20_000).count()
        < 15 * docs_df.count()
    )


def test_handles_very_long_texts(spark):
    long_text = prose(1, 60_000)
    assert_matches_brute_force(
        make_docs_df(
            spark,
            [
                (1, long_text + long_text[:5000]),
                (2, perturb_text(long_text, 1, 50)),
                (3, "z" * 140_000),
            ],
        ),
        100,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, large_scale):
    text_a = prose(1, 90)
    text_b = prose(1, 50) + prose(2, 50)
    rows = [
        (5, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_b),
        (5, text_a),
        (None, None),
        (-(2**63), text_b),
    ]
    for session in (spark, large_scale):
        docs_df = add_conflicting_columns(
            make_docs_df(session, rows),
            "doc",
            "variant",
            "spans",
            "N_BYTES",
            "start",
            "_bucket",
            "_digest",
        )
        assert_matches_brute_force(docs_df, 100)
    assert remove_repeats(docs_df).first()["_right_0"] == "clash"
    assert_matches_brute_force(docs_df.filter("text IS NULL"), 100)
    assert_matches_brute_force(docs_df.filter("doc_id = 7"), 100)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), min_size=1),
        min_size=1,
        max_size=11,
    )
)
def test_loser_tree_sorts_and_returns_common_prefix_lengths(runs):
    runs = [np.array(sorted(run), np.uint8) for run in runs]
    rows = np.concatenate(runs)
    offsets = lengths_to_offsets([len(run) for run in runs])
    order, prefix_lengths = merge_runs(
        rows, np.concatenate([common_prefix_lengths(run) for run in runs]), offsets
    )
    assert sorted(order) == list(range(len(rows)))
    assert rows[order].tolist() == sorted(rows.tolist())
    assert prefix_lengths.tolist() == common_prefix_lengths(rows[order]).tolist()
