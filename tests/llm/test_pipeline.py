"""Tests for the corpus pipeline on synthetic documents with injected defects and edge cases."""

import re
import runpy
from pathlib import Path

import pytest

import corpus_pipeline
from starloom.llm.pieces import decode
from starloom.operators.checkpoints import checkpoint_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    perturb_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [
        (
            doc_id,
            text,
            ["en", "de", None][doc_id % 3],
            f"s{min(doc_id % 7, 2)}",
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    return checkpoint_as_parquet(spark.createDataFrame(rows, SCHEMA).coalesce(2))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(80)}
    dirty_texts = {
        100: "too short",
        101: "spam and eggs " * 40,
        102: clean_texts[1],
        103: perturb_text(clean_texts[2], 1, 1),
        104: f"{prose(104, 80)}|{clean_texts[3][:400]}",
    }
    docs_df = documents(spark, (clean_texts | dirty_texts).items())
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_as_parquet(stage(spark, docs_df, str(tmp_path)))
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert docs_df.filter("n_chars <> length(text)").isEmpty()
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    assert set(stage_outputs[0]) == {*clean_texts, 102, 103, 104}
    assert set(stage_outputs[1]) == {*clean_texts, 104}
    assert stage_outputs[2] == clean_texts | {104: f"{prose(104, 80)}|"}
    assert (
        stage_outputs[3].items() < stage_outputs[2].items()
        and len(stage_outputs[3]) > 30
    )
    assert (
        dict(
            decode(corpus_pipeline.run(spark, str(tmp_path)))
            .select("doc_id", "text")
            .collect()
        )
        == stage_outputs[3]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, name, stage
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(1, 90)),
        (50, prose(1, 90)),
        (51, prose(2, 40_000)),
    ]
    docs_df = documents(spark, texts).union(
        spark.createDataFrame([(None,) * 5], SCHEMA).coalesce(1)
    )
    docs_df = add_conflicting_columns(
        docs_df,
        "kept",
        "component_id",
        "kept_text",
        "topic",
        "n_tokens",
        "selected",
        "ids",
    )
    output_ids = [row.doc_id for row in stage(spark, docs_df, "").collect()]
    input_count = len(texts) + 1
    expected_counts = {
        "quality_rules": [3],
        "jaccard_join": [input_count - 1],
        "mixing": range(input_count),
    }
    assert len(output_ids) in expected_counts.get(name, [input_count])
    assert (
        stage(spark, checkpoint_as_parquet(docs_df.filter("doc_id < 0")), "").collect()
        == []
    )


def test_readme_example_writes_shards(spark, samples, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    (tmp_path / "example.py").write_text(
        re.search(r"```python\n(from starloom.llm.*?)```", readme, re.DOTALL)[1]
    )
    prepare = runpy.run_path(str(tmp_path / "example.py"))["prepare"]
    prepare(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet"), f"{tmp_path}/shards"
    )
    assert {row.lang for row in spark.read.parquet(f"{tmp_path}/shards").collect()} == {
        "en",
        "de",
        "fr",
    }
