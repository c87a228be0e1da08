"""Check that per-key operations shuffle once and scale partition count with data size. All data is synthetic."""

import re
from starloom.operators.checkpoints import checkpoint
from starloom.operators.grouping import TASK_BYTES_SETTING, apply_per_key
from starloom.plans.registry.reports import registrations_rollup
from starloom.plans.registry.vehicles import dedup_registrations
from tests.odd_rows import registrations
from tests.support import assert_rows_equal, get_physical_plan, write_raw_tables


def with_small_partitions(spark):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "20000")
    return session


def write_skewed_vehicles(folder, num_vehicles):
    """Write two identical registrations per vehicle, plus one heavily duplicated hot key."""
    overrides = [
        {"vin": f"TEST{key:013}", "d_reg": f"2021-{1 + key % 12}-1"}
        for key in range(num_vehicles)
    ]
    return write_raw_tables(
        folder, registrations_2021=registrations(overrides * 2 + [{}] * 1500)
    )


def max_shuffle_partitions(df):
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)))
    )


def test_apply_per_key_shuffles_rare_keys_once_without_repartitioning_hot_keys(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    skewed_df = (
        with_small_partitions(spark)
        .range(0, 40_000, numPartitions=20)
        .selectExpr(key_expr)
    )
    counts_df = apply_per_key(skewed_df, ["key"], lambda df: df.groupBy("key").count())
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(counts_df))) == 2
    assert_rows_equal(counts_df, skewed_df.groupBy("key").count().collect())
    partition_ids_df = apply_per_key(skewed_df, ["key"], lambda df: df).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(size for _, size in partition_ids_df.groupBy("task").count().collect())
        < 1500
    )
