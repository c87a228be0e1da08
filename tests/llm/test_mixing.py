"""Tests for raking to multiple target marginals and for mixture sampling."""

import random
from collections import Counter

import pytest

from starloom.llm.mixing import TemperatureWeights, sample_mixture, with_keyword_topics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    add_conflicting_columns,
    split_words,
)

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": TemperatureWeights(0),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a corpus where language correlates with source, so independent column weights would miss the targets."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [6, 2, 1.5, 1])[0]
        lang = rng.choices(["en", "de"], [9 if source == "web" else 1, 1])[0]
        rows.append(
            (
                doc_id,
                "text",
                source,
                lang,
                rng.choices([0, 1, 2], [3, 2, 2])[0],
                rng.randint(1, 200),
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


def compute_token_shares(rows, group_col, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += row.n_tokens * row[weight_col]
    return {
        value: total / sum(row.n_tokens for row in rows)
        for value, total in totals.items()
    }


def test_matches_all_target_marginals(skewed):
    rows = sample_mixture(skewed, TARGETS, token_share=0.3).collect()
    expected_shares = {
        "source": {"web": 0.15, "books": 0.075, None: 0.075, "spam": 0},
        "lang": {"en": 0.18, "de": 0.12},
        "topic": dict.fromkeys(range(3), 0.1),
    }
    for column, expected in expected_shares.items():
        assert compute_token_shares(rows, column, "probability") == pytest.approx(
            expected, abs=1e-8
        )
        assert compute_token_shares(rows, column, "selected") == pytest.approx(
            expected, abs=0.01
        )


def test_undersized_group_is_fully_selected_and_logged(skewed, caplog):
    rows = sample_mixture(
        skewed, {"source": {"web": 1, "spam": 1}}, token_share=0.5
    ).collect()
    assert all(row.selected for row in rows if row.source == "spam")
    assert compute_token_shares(rows, "source", "probability")["web"] == pytest.approx(
        0.25
    )
    assert "cannot be met" in caplog.text


def test_sample_depends_on_seed_not_partitioning(skewed):
    def sample_doc_ids(docs_df, seed):
        return {
            row.doc_id
            for row in sample_mixture(docs_df, TARGETS, 0.3, seed)
            .filter("selected")
            .select("doc_id")
            .collect()
        }

    assert (
        sample_doc_ids(skewed.repartition(5), 1)
        == sample_doc_ids(skewed, 1)
        != sample_doc_ids(skewed, 2)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None,) * 6,
        (1, "a", "web", "en", 0, 5),
        (1, "a", "web", "en", 0, 5),
        (2, "", "web", "de", 1, -3),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "probability",
        "Selected",
        "tokens",
        "_margin0_0",
    )
    targets = dict.fromkeys(TARGETS, TemperatureWeights(0.5))
    mixture_rows = sorted(
        sample_mixture(docs_df, targets, 0.5).collect(), key=lambda row: row.doc_id or 0
    )
    assert [row.probability for row in mixture_rows] == pytest.approx([0, 0.5, 0.5, 0])
    assert mixture_rows[1] == mixture_rows[2] and mixture_rows[1].tokens == "clash"
    assert sample_mixture(docs_df.filter("doc_id = 7"), targets, 0.5).collect() == []


def test_assigns_topic_by_most_frequent_long_word(spark):
    texts = [
        "Orchard the the the orchard apples",
        "pears and an ORCHARD or orchard",
        "w " * 1_500_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        with_keyword_topics(make_docs_df(spark, enumerate(texts)), topics=1000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [len(split_words(text)) for text in texts]
    assert [row.topic is None for row in rows] == [
        all(len(word) < 5 for word in split_words(text)) for text in texts
    ]
    assert rows[0].topic == rows[1].topic and len({row.topic for row in rows}) > 4
