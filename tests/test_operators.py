"""Tests for key generation, joins, ordered operators, staging and validation, including large-scale code paths."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from starloom.model import Calendar, Field, LookupDimension, Table
from starloom.operators import checks
from starloom.operators.calendars import build_date_dimension, join_on_date_text
from starloom.operators.checkpoints import checkpoint_with_size
from starloom.operators.columns import conform_to_schema, split_table, union_by_name
from starloom.operators.dimensions import (
    build_lookups,
    lookup_case_insensitive,
    build_case_insensitive_dimension,
)
from starloom.operators.joins import equi_join, lookup_join, find_new_rows, salted_join
from starloom.operators.keys import with_surrogate_keys
from starloom.operators.ordered import (
    first_per_key,
    first_rows,
    values_at_ranks,
    with_previous,
)
from starloom.plans.registry.model import RAW_SCHEMA, RULES
from tests.odd_rows import registrations
from tests.support import assert_rows_equal, make_df, get_physical_plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_keys_do_not_depend_on_partitioning(large_scale, partitions):
    rows = [(None if line % 5 == 0 else min(line % 9, 4), line) for line in range(500)]
    keyed_df = with_surrogate_keys(
        make_df(large_scale, rows, "office int, line int").repartition(partitions),
        ["office", "line"],
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    assert_rows_equal(keyed_df, [(key, *row) for key, row in enumerate(sorted_rows, 1)])


def test_unordered_keys_are_contiguous_across_empty_partitions(spark):
    df = (
        spark.range(0, 100, numPartitions=10)
        .filter("id BETWEEN 25 AND 35 OR id > 85")
        .toDF("value")
    )
    assert sorted(
        row.id for row in with_surrogate_keys(df, start=41).collect()
    ) == list(range(41, 66))
    assert with_surrogate_keys(df.filter("false"), ["value"]).collect() == []


def test_task_retries_do_not_affect_keys_or_checkpoint_size(large_scale):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = (
        large_scale.range(0, 300, numPartitions=3)
        .toDF("value")
        .mapInArrow(fail_on_first_attempt, "value bigint")
    )
    assert_rows_equal(
        with_surrogate_keys(df), [(value + 1, value) for value in range(300)]
    )
    assert (
        checkpoint_with_size(df).bytes
        == checkpoint_with_size(large_scale.range(300)).bytes
    )


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("inner", True), ("left", False), ("semi", False), ("anti", True)],
)
def test_salted_join_matches_unsalted_join(large_scale, how, null_safe):
    df = large_scale.range(0, 900, numPartitions=6).selectExpr(
        "id", "array(7, NULL, id)[int(id % 3)] AS key"
    )
    lookup_rows = [(key, f"member {key}") for key in (None, 7, *range(20, 400))]
    lookup_df = make_df(large_scale, lookup_rows, "key bigint, name string")
    expected_df = equi_join(df, lookup_df, ["key"], how, null_safe)
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], how, null_safe), expected_df.collect()
    )


def test_salted_join_matches_equal_values_of_different_types(large_scale):
    df = make_df(large_scale, [(1, -0.0), (2, 1.5)], "key int, size float")
    lookup_df = make_df(
        large_scale,
        [(1, 0.0, "a"), (2, 1.5, "b")],
        "key bigint, size double, name string",
    )
    assert_rows_equal(
        salted_join(df, lookup_df, ["key", "size"]), [(1, 0.0, "a"), (2, 1.5, "b")]
    )


def test_salted_join_distributes_skewed_key(large_scale):
    skewed_df = large_scale.range(0, 6000, numPartitions=16).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = lookup_join(
        skewed_df, checkpoint_with_size(large_scale.range(6000).toDF("key")), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 3000


def test_salted_join_distributes_skewed_key_from_single_partition(large_scale):
    skewed_df = large_scale.range(0, 6000, numPartitions=1).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = salted_join(skewed_df, large_scale.range(6000).toDF("key"), ["key"])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 1800


def test_lookup_join_broadcasts_only_within_size_threshold(spark, large_scale):
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (large_scale, "SortMergeJoin"),
    ):
        assert f"{join_strategy} Inner" in get_physical_plan(
            lookup_join(
                session.range(10), checkpoint_with_size(session.range(5)), ["id"]
            )
        )


@pytest.mark.parametrize("session_name", ["spark", "large_scale"])
def test_find_new_rows_uses_null_safe_equality(request, session_name):
    session = request.getfixturevalue(session_name)
    schema = "a string, b string"
    incoming_df = make_df(
        session, [(None, "x"), ("x", None), (None, None), ("", None)], schema
    )
    existing_df = make_df(session, [(None, "x"), (None, "x"), (None, None)], schema)
    assert_rows_equal(
        find_new_rows(incoming_df, existing_df, ["a", "b"]), [("x", None), ("", None)]
    )


@pytest.mark.parametrize("count", [1, 700, 1502, 5000])
def test_first_rows_handles_gaps_in_positions(spark, count):
    positions = [
        -(2**63),
        *random.Random(1).sample(range(10**6), 1500),
        10**15,
        2**63 - 1,
    ]
    result_df = first_rows(make_df(spark, zip(positions), "line bigint"), "line", count)
    assert_rows_equal(result_df, zip(sorted(positions)[:count]))


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        first_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
        )
    )
    assert "row_number(), 1, Partial" in plan


def test_previous_row_is_found_across_blocks(large_scale):
    rows = sorted(
        ("hot" if step % 3 else f"rare {step % 7}", step) for step in range(120)
    )
    lagged_df = with_previous(
        make_df(large_scale, rows, "key string, step int"),
        ["key"],
        ["step"],
        ["step"],
        block_rows=5,
    )
    expected = [
        (*row, prev_row[1] if prev_row[0] == row[0] else None)
        for prev_row, row in pairwise([(None, None), *rows])
    ]
    assert_rows_equal(lagged_df.select("key", "step", "previous.step"), expected)


def test_order_statistics_are_exact_when_group_spans_partitions(large_scale):
    rng = random.Random(2)
    values_by_group = defaultdict(list)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", "rare"]), rng.randrange(300))
        for _ in range(900)
    ]
    for group, value in sorted(rows, key=lambda row: row[1]):
        values_by_group[group].append(value)
    histogram_df = (
        make_df(large_scale, rows, "name string, value int")
        .groupBy("name", "value")
        .count()
    )
    result_df = values_at_ranks(
        histogram_df,
        ["name"],
        "value",
        {"low": "1", "middle": "total div 2", "high": "total"},
    )
    assert_rows_equal(
        result_df,
        [
            (group, values[0], values[len(values) // 2 - 1], values[-1])
            for group, values in values_by_group.items()
        ],
    )


def test_staging_cleans_and_casts_values_and_reports_rejection_reasons(spark):
    overrides = [
        {"model": ".0", "fuel": "N/A"},
        {"d_reg": "31.02.2021", "person": "PP", "capacity": "12d"},
    ]
    raw_df = make_df(spark, registrations(overrides), RAW_SCHEMA).drop("vin")
    staged_df = RULES.accepted(raw_df).select(
        "oper_name", "d_reg", "dep", "model", "vin", "make_year", "fuel", "own_weight"
    )
    assert_rows_equal(
        staged_df,
        [("NEW. IMPORTED", date(2021, 4, 3), "ONEIL", "", None, 2015, None, 1200.5)],
    )
    (rejected_row,) = RULES.rejected(raw_df, ["line_no"]).collect()
    assert (rejected_row.line_no, rejected_row.own_weight) == (4, "1'200,5")
    expected_errors = [
        ("person", "too_long", "PP"),
        ("d_reg", "bad_date", "31.02.2021"),
        ("capacity", "bad_number", "12d"),
    ]
    assert_rows_equal(rejected_row.faults, expected_errors)


def test_columns_are_matched_by_name(spark):
    combined_df = union_by_name(
        [
            make_df(spark, [(1, "x")], "a int, b string"),
            make_df(spark, [("y",)], "b string"),
        ]
    )
    fields = [Field("b"), Field("c", "date"), Field("a", "double")]
    assert_rows_equal(
        conform_to_schema(combined_df, fields), [("x", None, 1.0), ("y", None, None)]
    )
    with pytest.raises(ValueError, match="c, d"):
        split_table(combined_df, {"left": ["a", "d"], "right": ["c"]})


def test_lookups_with_shared_columns_use_independent_sort_orders(spark):
    name_field = Field("name", width=2)
    size_field = Field("size", "int")
    by_name = LookupDimension("by_name", "name_id", (name_field, size_field))
    by_size = LookupDimension(
        "by_size", "size_id", (size_field, name_field), null_is_member=False
    )
    df = make_df(
        spark,
        [("b", 9), ("a", 10), ("a", 10), (None, 1), ("long", 0)],
        "name string, size int",
    )
    lookups = build_lookups(df, [by_name, by_size])
    assert_rows_equal(lookups[by_name].rows, [(1, None, 1), (2, "a", 10), (3, "b", 9)])
    assert_rows_equal(lookups[by_size].rows, [(1, 9, "b"), (2, 10, "a")])


def test_lookup_can_ignore_case_and_trailing_spaces(spark):
    df = make_df(spark, zip(["Éa", "éA  ", " éa", "ea", None]), "name string")
    dimension_df = build_case_insensitive_dimension(df, ["name"])
    assert_rows_equal(
        dimension_df,
        [(1, None, 1, 1), (2, " éa", 1, 1), (3, "ea", 1, 1), (4, "Éa", 2, 2)],
    )
    keyed_df = lookup_case_insensitive(df, dimension_df, ["name"], "name_id")
    assert dict(keyed_df.collect()) == {"Éa": 4, "éA  ": 4, " éa": 2, "ea": 3, None: 1}


@pytest.mark.parametrize(
    ("match", "expected"), [("date", [5, 5, 107]), ("text", [5, 107])]
)
def test_date_join_drops_zero_padded_dates_in_text_mode(spark, match, expected):
    dates_df = build_date_dimension(
        spark, Calendar("days", "day_id", "since", date(2011, 8, 1), date(2011, 12, 31))
    )
    df = make_df(
        spark,
        zip(["2011-08-05", "2011-8-5", "2011-11-15", "2012-1-1", "soon", None]),
        "since string",
    )
    assert_rows_equal(
        join_on_date_text(df, dates_df, "since", "day_id", match).select("day_id"),
        zip(expected),
    )


def test_checks_report_constraint_violations(spark):
    df = make_df(
        spark,
        [(1, "x" * 30), (1, "😀" * 30), (9, "x" * 31), (None, None)],
        "id bigint, kind string",
    )
    assert_rows_equal(
        checks.primary_key_violations(df, ["id"]),
        [(1, "duplicate", 2), (None, "null_key", 1)],
    )
    assert_rows_equal(checks.foreign_key_violations(df, "id", spark.range(2)), [(9, 1)])
    assert_rows_equal(
        checks.not_null_violations(df, ["kind", "id"], []), [("kind,id", 2)]
    )
    assert_rows_equal(
        checks.width_violations(df, [Field("kind", width=30)], ["id"]),
        [(9, "kind", 30, 31)],
    )
