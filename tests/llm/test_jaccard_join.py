"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from starloom.llm import jaccard_tiles
from starloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tests.llm.brute_force import compute_jaccard_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    perturb_text,
    add_conflicting_columns,
)


def assert_matches_brute_force(docs_df, threshold_percent=80, size=5, **kwargs):
    actual = (
        near_duplicate_groups(docs_df, threshold_percent / 100, size, **kwargs)
        .drop("text_hash")
        .collect()
    )
    assert Counter(map(tuple, actual)) == compute_jaccard_groups(
        docs_df.collect(), threshold_percent, size
    )


def corpus():
    words = [f"w{index}" for index in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO WORDS",
        "two words more",
        "ÉTÉ",
        "été",
        *[prose(1, 60)] * 40,
    ]
    texts += [perturb_text(prose(seed % 3, 150), seed, seed % 7) for seed in range(150)]
    texts += [f"{prose(9, 100)} {prose(seed, seed % 40)}" for seed in range(100, 160)]
    texts += [" ".join(words[start : start + 49]) for start in range(0, 150, 5)]
    texts += [" ".join(words[:length]) for length in (7, 8, 9, 83, 84, 104)]
    return list(
        zip(random.Random(1).sample(range(-50, 5000), len(texts)), texts, strict=True)
    )


def test_groups_and_edge_counts_match_brute_force(spark):
    assert_matches_brute_force(make_docs_df(spark, corpus()))


def test_small_tiles_without_broadcast_match_brute_force(large_scale):
    assert_matches_brute_force(make_docs_df(large_scale, corpus()), tile_sets=9)


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_dense_sets_with_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    texts = (
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(150)
    )
    assert_matches_brute_force(make_docs_df(spark, enumerate(texts)), percent, size=1)


def test_long_texts_are_compared_without_truncation(spark):
    long_text = prose(1, 100_000)
    assert_matches_brute_force(
        make_docs_df(
            spark,
            enumerate(
                [
                    long_text,
                    perturb_text(long_text, 1, 500),
                    f"{long_text} {prose(2, 30_000)}",
                ]
            ),
        )
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    first_text = prose(1, 90)
    second_text = prose(2, 90)
    rows = [
        (5, first_text),
        (5, first_text),
        (9, perturb_text(first_text, 1, 1)),
        (None, first_text),
        (None, second_text),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "component_id", "text_hash", "tag", "block", "_rows0"
    )
    assert_matches_brute_force(docs_df)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, first_text), (None, second_text), (3, None), (4, "")]
    )
    assert_matches_brute_force(docs_df.filter("doc_id = 3"))
    assert drop_near_duplicates(docs_df.filter("doc_id = 7")).collect() == []


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    captured_tiles = []
    original_tiles = jaccard_tiles._tiles
    monkeypatch.setattr(
        jaccard_tiles,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    texts = [
        perturb_text(prose(1, 200), seed, 1 if seed > 10 else 4) for seed in range(700)
    ]
    assert_matches_brute_force(make_docs_df(spark, enumerate(texts)), tile_sets=20)
    assert (
        captured_tiles[0]
        .groupBy("block")
        .count()
        .filter(f"count > {2 * len(texts)}")
        .isEmpty()
    )


def test_large_sets_at_similarity_threshold(spark):
    rng, texts = random.Random(1), []
    for group_id in range(25):
        words = [f"f{group_id}w{index}" for index in range(400)]
        texts += [
            " ".join(rng.sample(words, size))
            for size in (400, 320, 320, 319, 360, 355, 355, 350)
        ]
    assert_matches_brute_force(make_docs_df(spark, enumerate(texts)), size=1)
