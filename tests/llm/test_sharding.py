"""Tests for shard balancing and numbering."""

from collections import Counter, defaultdict

import pytest

from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def assert_valid_shards(rows, n_shards, tolerance):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    bytes_by_doc = Counter()
    for row in rows:
        assert row["size"] == len((row.text or "").encode()) + 1
        shard_sizes[row.shard] += row["size"]
        bytes_by_doc[row.doc_id, row.text or ""] += row["size"]
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / n_shards
    assert set(shard_sizes) <= set(range(n_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size)
        <= max(tolerance * mean_size, *bytes_by_doc.values())
        for shard in range(n_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("shards", "tolerance"), [(1, 0.002), (3, 0.05), (8, 0.0)])
def test_shards_are_balanced_with_many_duplicate_texts(spark, shards, tolerance):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed % 50) for seed in range(2000)),
        *[prose(0, 30)] * 1000,
    ]
    rows = assign_shards(
        make_docs_df(spark, enumerate(texts)), shards, tolerance, range_bytes=20_000
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert_valid_shards(rows, shards, tolerance)
    assert len({(row.text or "", row.shard) for row in rows}) < len(set(texts)) + shards


def test_assignment_ignores_input_partitioning_and_shuffles_once(spark):
    docs_df = make_docs_df(spark, ((seed, prose(seed, 20)) for seed in range(300)))
    sharded_df = assign_shards(docs_df, 4)
    assert get_physical_plan(sharded_df).count("hashpartitioning(") == 1
    assert sorted(sharded_df.collect()) == sorted(
        assign_shards(docs_df.repartition(7), 4).collect()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None),
        (None, "x"),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
        (-5, "é" * 2_000_000),
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "size", "Shard", "slot", "_range0"
    )
    sharded_rows = assign_shards(docs_df, 8).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_valid_shards(sharded_rows, 8, 0.002)
    assert assign_shards(docs_df.filter("doc_id = 7"), 8).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        make_docs_df(spark, ((seed, prose(seed, 20)) for seed in range(100))), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sorted(written_df.collect()) == sorted(sharded_df.collect())
