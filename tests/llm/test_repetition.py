"""Tests comparing the repetition filters with brute-force sliding-window counts."""

import random

from starloom.llm.repetition import RepetitionLimits, with_repetition_metrics
from tests.llm.brute_force import compute_repetition_metrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    add_conflicting_columns,
)


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "é# ", "A "][: 2 + n % 3], k=n))
        for n in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(1, 200) + " " + prose(1, 40),
    ]
    for row in with_repetition_metrics(
        make_docs_df(spark, enumerate(texts)), RepetitionLimits(min_repeat=5)
    ).collect():
        expected = compute_repetition_metrics(row.text, 5)
        assert {name: row[name] for name in expected} == expected


def test_each_threshold_rejects_independently(spark):
    texts = {
        "clean": prose(1, 300),
        "short": prose(2, 49),
        "windows": " ".join([prose(3, 30)] * 2),
        "fraction": " ".join([prose(4, 45), prose(5, 110), prose(4, 45)]),
        "longest": " ".join([prose(6, 201), prose(7, 2000), prose(6, 201)]),
    }
    metrics_df = with_repetition_metrics(make_docs_df(spark, enumerate(texts.values())))
    flags = {row.text: (row.base_failed, row.kept) for row in metrics_df.collect()}
    assert [flags[text] for text in texts.values()] == [
        (False, True),
        *[(True, False)] * 2,
        *[(False, False)] * 2,
    ]


def test_very_long_text_is_not_truncated(spark):
    text = " ".join([prose(1, 300), prose(2, 400_000), prose(1, 300)])
    row = with_repetition_metrics(make_docs_df(spark, [(1, text)])).drop("text").first()
    assert (row.n_words, row.longest_repeat, row.kept) == (400_600, 300, False)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        make_docs_df(spark, [(None, prose(1, 60))] * 2), "KEPT", "n_words"
    )
    metrics_df = with_repetition_metrics(docs_df)
    assert [
        (row.kept, row.n_words, row["odd.name"]) for row in metrics_df.collect()
    ] == [(True, 60, "clash")] * 2
    assert with_repetition_metrics(docs_df.filter("text = ''")).collect() == []
