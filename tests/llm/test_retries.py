"""Tests that operators that shuffle or persist rows return the same result after task retries."""

import pytest
from pyspark import TaskContext

from starloom.llm.jaccard_join import near_duplicate_groups
from starloom.llm.mixing import TemperatureWeights, sample_mixture, with_keyword_topics
from starloom.llm.pieces import encode
from starloom.llm.sharding import assign_shards
from starloom.llm.substring_dedup import remove_repeats
from starloom.operators.checkpoints import checkpoint_as_parquet
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose, perturb_text

OPERATORS = {
    "sharding": lambda df: assign_shards(df, 3),
    "mixing": lambda df: sample_mixture(
        with_keyword_topics(df, 2), {"topic": TemperatureWeights(0.5)}, 0.5
    ),
    "near_duplicates": near_duplicate_groups,
    "repeated_passages": remove_repeats,
    "pieces": encode,
}


@pytest.fixture(scope="module")
def docs(spark):
    clean_texts = [prose(seed, 150) for seed in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean_texts,
        clean_texts[0],
        perturb_text(clean_texts[1], 1, 1),
        prose(20, 4000),
    ]
    return checkpoint_as_parquet(make_docs_df(spark, enumerate(texts)))


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_when_tasks_fail_after_emitting_rows(docs, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def run_operator(df):
        return sorted(OPERATORS[name](df).collect(), key=lambda row: row.doc_id)

    expected = run_operator(docs)
    assert len(expected) == docs.count()
    assert run_operator(docs.mapInArrow(fail_on_first_attempt, docs.schema)) == expected
