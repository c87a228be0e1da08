"""Many-to-one joins that handle skewed join keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from starloom.functions.syntax import quoted
from starloom.operators.checkpoints import SizedFrame, checkpoint_with_size
from starloom.operators.columns import unique_column_name

# Skew is measured in equal-sized logical splits of the input: one per shuffle partition, clamped to these bounds.
_FEWEST_SHARES, _MOST_SHARES = 4096, 131072
_BUCKETS_PER_SHARE = 4

log = logging.getLogger(__name__)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with the same name, keeping the left join keys. With ``null_safe``, null matches null."""
    aliases = {
        name: unique_column_name(left, f"right{index}_")
        for index, name in enumerate(on)
    }
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(name)} {operator} {alias}" for name, alias in aliases.items()
    )
    joined_df = left.join(
        right.toDF(*(aliases.get(name, name) for name in right.columns)),
        expr(condition),
        how,
    )
    return joined_df.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with unique keys. Supports ``inner``, ``left``, ``semi`` and ``anti`` joins.

    Broadcasts the table if its measured size allows; otherwise falls back to ``salted_join``.
    """
    if table.fits_broadcast:
        return equi_join(rows, broadcast(table.rows), on, how, null_safe)
    log.info(
        "The table looked up by %s takes %d bytes, so it is shuffled",
        list(on),
        table.bytes,
    )
    return salted_join(rows, table.rows, on, how, null_safe, keys_from)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting hot keys to spread their rows across tasks.

    Keys are hashed into a bounded number of buckets. A bucket with ``n`` logical splits' worth of rows gets
    ``n`` salt values, and its lookup rows are replicated for each, which grows ``table`` by at most
    about 25%. The salt is derived from a row's content and, to spread exact duplicates, its input partition.
    Neither depends on row order, so a retried task sends every row to the same partition.

    Computing bucket counts scans the join keys of ``rows`` a second time. Pass ``keys_from`` if another
    DataFrame has a similar key distribution and is cheaper to read; it affects only load balancing.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(max(num_partitions, _FEWEST_SHARES), _MOST_SHARES)
    hash_column, bucket_column, salt_count_column, salt_column = (
        unique_column_name(rows, prefix)
        for prefix in ("digest", "bucket", "ways", "salt")
    )
    key_hash = _key_hash(rows, table, on)
    hash_exprs = (
        f"{key_hash} AS {hash_column}",
        f"pmod({key_hash}, {num_splits * _BUCKETS_PER_SHARE}) AS {bucket_column}",
    )
    buckets_df = (rows if keys_from is None else keys_from).selectExpr(hash_exprs[1])
    hot_buckets_df = broadcast(
        _hot_buckets(buckets_df.toDF("bucket"), num_splits).toDF(
            bucket_column, salt_count_column
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        bucketed_df = df.selectExpr("*", *hash_exprs).join(
            hot_buckets_df, bucket_column, "left"
        )
        return bucketed_df.selectExpr(
            *map(quoted, df.columns), hash_column, f"{salt_sql} AS {salt_column}"
        )

    hashable_columns = ", ".join(
        quoted(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = add_salt(
        rows,
        f"IF({salt_count_column} IS NULL, 0, pmod(hash(spark_partition_id(), {hashable_columns}), {salt_count_column}))",
    )
    replicated_df = add_salt(
        table, f"explode(sequence(0, coalesce({salt_count_column}, 1) - 1))"
    )
    # The join sorts by its keys, so putting the hash first avoids nearly all string comparisons.
    return equi_join(
        salted_df, replicated_df, [hash_column, salt_column, *on], how, null_safe
    ).drop(hash_column, salt_column)


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> str:
    """Return SQL that hashes the join keys identically on both sides, even if types differ (e.g. int and bigint)."""
    join_keys = [quoted(name) for name in on]
    common_schema = (
        left.selectExpr(*join_keys).union(right.selectExpr(*join_keys)).schema
    )
    cast_exprs = (
        f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
        for field in common_schema
    )
    return f"xxhash64({', '.join(cast_exprs)})"


def _hot_buckets(buckets_df: DataFrame, num_splits: int) -> DataFrame:
    """Return the skewed buckets and their salt counts (``ways``), at most ``num_splits / 2`` rows."""
    return (
        buckets_df.groupBy("bucket")
        .count()
        .selectExpr(
            "collect_list(struct(bucket, count)) AS counts", "sum(count) AS total"
        )
        .selectExpr("inline(counts)", "total")
        .selectExpr("bucket", f"CAST(count / total * {num_splits} AS int) AS ways")
        .filter("ways > 1")
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one task, as a window would."""
    return lookup_join(
        rows,
        checkpoint_with_size(rows.groupBy(*by).agg(*aggregates)),
        by,
        null_safe=True,
    )


def find_new_rows(
    candidates_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return candidates with no null-safe match in ``existing_df``. Candidates must have unique join keys.

    If the candidates' key hashes are small enough to broadcast, they are used to prefilter the existing
    rows, so a small batch is compared with a large table without shuffling that table.
    """
    hash_sql = f"{_key_hash(candidates_df, existing_df, on)} AS _row_hash"
    candidate_hashes = checkpoint_with_size(candidates_df.selectExpr(hash_sql))
    existing_df = existing_df.selectExpr(*map(quoted, on))
    if candidate_hashes.fits_broadcast:
        existing_df = lookup_join(
            existing_df.selectExpr("*", hash_sql),
            candidate_hashes,
            ["_row_hash"],
            "semi",
        ).drop("_row_hash")
    return equi_join(candidates_df, existing_df.distinct(), on, "anti", null_safe=True)
