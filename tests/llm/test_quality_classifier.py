"""Tests for the factorization machine and for the quality classifier on held-out data."""

from itertools import combinations

import numpy as np
import pytest

from starloom.llm.factorization_machine import FactorizationMachine, SparseRows
from starloom.llm.quality_classifier import FeatureConfig, fit_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    add_conflicting_columns,
)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def corrupt_text(text, mode):
    """Return a low-quality version of the text: all caps (0), symbol noise (1) or one repeated word (2)."""
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " $# "),
        "buy " * len(text.split()),
    ][mode]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, (20, 4))
    features = rng.permutation(20)[:9]
    values = rng.random(9)
    terms = weights[features] * values[:, None]
    logits = [
        row_terms[:, 0].sum()
        + sum(a[1:] @ b[1:] for a, b in combinations(row_terms, 2))
        for row_terms in np.split(terms, [1])
    ]
    scores = FactorizationMachine(weights).probabilities(
        SparseRows(features, values, np.array([0, 1, 9]))
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array(logits))))


@pytest.mark.parametrize("bounds", [{}, {"max_examples": 200, "max_entries": 15_000}])
def test_detects_low_quality_held_out_documents(spark, bounds):
    texts = [
        prose(n, 30 + n % 90) if n % 4 else corrupt_text(prose(n, 30 + n % 90), n % 3)
        for n in range(600)
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, ((n, int(n % 4 > 0)) for n in range(400))),
        **bounds,
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0)
        for row in model.score(docs_df.filter("doc_id >= 400")).collect()
    )


def test_learns_word_metadata_interaction(spark):
    """The label is an XOR of two features, which a linear model cannot represent."""
    rows = [
        (n, ["spring", "winter"][n % 2], [None, "south"][n // 2 % 2])
        for n in range(440)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, region string")
    labels_df = make_labels_df(spark, ((n, (n + n // 2) % 2) for n in range(400)))
    scored_df = fit_quality_model(
        docs_df, labels_df, FeatureConfig(metadata=["region"])
    ).score(docs_df.filter("doc_id >= 400"))
    assert all(
        abs(row.score - (row.doc_id + row.doc_id // 2) % 2) < 0.1
        for row in scored_df.collect()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (50, prose(1, 400_000)),
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "score", "label", "features", "metadata", "draw"
    )
    labels_df = make_labels_df(
        spark,
        [
            (0, 0),
            (3, 1),
            (3, 1),
            (4, 0),
            (4, 1),
            (5, None),
            (6, 7),
            (None, 1),
            (99, 0),
            (50, 1),
        ],
    )
    model = fit_quality_model(docs_df, labels_df)
    scores = model.score(docs_df).select("text", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert len({(text or "", score) for text, score in scores}) == len(
        {text or "" for _, text in rows}
    )
    assert np.array_equal(
        model.machine.weights,
        fit_quality_model(docs_df.repartition(4), labels_df).machine.weights,
    )
    assert model.score(docs_df.filter("doc_id = 77")).collect() == []
    assert {
        row.score
        for row in fit_quality_model(docs_df.filter("doc_id = 77"), labels_df)
        .score(docs_df)
        .collect()
    } == {0.5}
