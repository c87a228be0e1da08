"""Tests comparing the production queries on the sample tables with brute-force results or held-out labels."""

import hashlib
import pickle
import subprocess
import sys
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from sentencepiece import SentencePieceProcessor

from starloom.llm import queries
from starloom.llm.pieces import default_model_path
from tests.llm.brute_force import (
    compute_jaccard_groups,
    tokenize_license_text,
    compute_substring_removals,
    payload_digest,
    compute_repetition_metrics,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
QUERIES = (
    queries.archived_pages,
    queries.balanced_shards,
    queries.license_findings,
    queries.piece_ids,
    queries.quality_scores,
    queries.raked_mixture,
    queries.repeated_passages,
    queries.repetition_verdicts,
    queries.similar_documents,
)


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    """Check that task closures unpickle without starloom, which is importable locally but may not be on a cluster."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, value):
        if not isinstance(value, Broadcast):
            payloads.append(original_dumps(serializer, value))
        return original_dumps(serializer, value)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    yield
    unpickle_script = "import pickle, sys; sys.modules['starloom'] = None; list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickle.dumps(payloads),
        check=True,
        timeout=120,
    )


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] or "" for row in table(data_dir, "documents")}


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_one_row_per_doc(result_df, texts):
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return rows


def test_piece_ids(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    for row in assert_one_row_per_doc(queries.piece_ids(spark, data_dir), texts):
        assert (
            row.ids == tokenizer.encode(texts[row.doc_id])
            and row.n_tokens == len(row.ids)
            and row.round_trip
        )


def test_balanced_shards(spark, data_dir, texts):
    shard_sizes = Counter()
    for row in assert_one_row_per_doc(queries.balanced_shards(spark, data_dir), texts):
        text_bytes = texts[row.doc_id].encode()
        assert (*row[1:4], row.grown_shard) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row["size"]
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(8), shard_sizes.total() / 8), rel=0.05
    )


def test_quality_scores_are_accurate_without_label_leakage(
    spark, data_dir, texts, tmp_path
):
    rows = assert_one_row_per_doc(queries.quality_scores(spark, data_dir), texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels = {row["doc_id"]: row["quality"] for row in table(data_dir, "labels")}
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 0] > 9 * confusion[0, 1] and confusion[1, 1] > 49 * confusion[1, 0]
    )

    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    projections = {
        "labels": ("doc_id", flipped_label_expr),
        "documents": ("doc_id", "text"),
    }
    for name, columns in projections.items():
        source_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        source_df.selectExpr(*columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        rows
    )


def test_repeated_passages(spark, data_dir, texts):
    removals = compute_substring_removals(texts.items(), 100)
    for doc_id, *actual in assert_one_row_per_doc(
        queries.repeated_passages(spark, data_dir), texts
    ):
        n_bytes, n_removed, spans, kept_bytes = removals[doc_id, texts[doc_id]]
        assert actual == [
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]


def test_license_findings(spark, data_dir, texts):
    rows = assert_one_row_per_doc(queries.license_findings(spark, data_dir), texts)
    assert sum(row.n_base for row in rows) > 0
    for row in rows:
        words = tokenize_license_text(texts[row.doc_id])
        ngrams = [
            (start, " ".join(words[start : start + n]))
            for n in (3, 4)
            for start in range(len(words) - n + 1)
        ]
        matches = {
            start: PHRASES[phrase] for start, phrase in ngrams if phrase in PHRASES
        }
        labels = sorted(set(matches.values()))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_raked_mixture(spark, data_dir, texts):
    rows = assert_one_row_per_doc(queries.raked_mixture(spark, data_dir), texts)
    sampled = [row for row in rows if row.selected]

    def count_tokens(subset, lang=None):
        return sum(row.n_tokens for row in subset if lang in (None, row.lang))

    assert count_tokens(sampled) / count_tokens(rows) == pytest.approx(
        queries.MIX_TOKEN_SHARE, abs=0.06
    )
    assert (
        count_tokens(sampled, "en") / count_tokens(sampled)
        < count_tokens(rows, "en") / count_tokens(rows) - 0.05
    )


def test_similar_documents(spark, data_dir, texts):
    assert Counter(
        map(tuple, queries.similar_documents(spark, data_dir).collect())
    ) == compute_jaccard_groups([*texts.items()])


def test_archived_pages(spark, data_dir, tmp_path):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages_df.union(
        pages_df.selectExpr("page_id + 1000000", "url", "html")
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_page_ids = [], {}
    for page in sorted(table(tmp_path, "pages"), key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page["page_id"])
        expected.append(
            (page["page_id"], len(payload), payload_digest(payload), *type_and_ref)
        )
    assert (
        sorted(
            row[:5] for row in queries.archived_pages(spark, str(tmp_path)).collect()
        )
        == expected
    )


def test_repetition_verdicts(spark, data_dir, texts):
    rows = assert_one_row_per_doc(queries.repetition_verdicts(spark, data_dir), texts)
    clean_ids = {row["doc_id"] for row in table(data_dir, "labels") if row["quality"]}
    for row in rows:
        expected = compute_repetition_metrics(texts[row.doc_id], 8)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.doc_id not in clean_ids or row.kept != row.base_failed


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, query):
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
