"""Dense surrogate keys without a single-partition window.

Rows are numbered within each partition, then checkpointed to keep the numbering stable. Adding the row
counts of preceding partitions gives keys from 1 to N. Only partition sizes are collected to the driver.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from starloom.functions.syntax import quoted
from starloom.model import ID
from starloom.operators.checkpoints import SizedFrame, checkpoint, row_bytes

# monotonically_increasing_id() stores the partition ID in the upper 31 bits and the row offset in the lower 33.
_PARTITION_ID_SQL = "CAST(shiftright(_place, 33) AS int)"
_PARTITION_OFFSET_SQL = f"(_place & {2**33 - 1})"


class _PartitionSlice(NamedTuple):
    """The row count and size of one group within one partition."""

    partition: int
    group: int
    rows: int
    bytes: int


def with_surrogate_keys(
    df: DataFrame, order_by: Sequence[str | Column] = (), key: str = ID, start: int = 1
) -> DataFrame:
    """Prepend a ``key`` column of consecutive surrogate keys beginning at ``start``.

    With ``order_by``, keys follow that order, nulls first, regardless of input partitioning. The sort
    columns should uniquely identify a row, which also spreads a skewed leading value across range
    partitions. Without it, rows are numbered in their current order with no shuffle.
    """
    indexed_df, slices = _assign_positions(df.orderBy(*order_by) if order_by else df)
    return indexed_df.selectExpr(
        f"{_position(slices)} + {start} AS {quoted(key)}", *map(quoted, df.columns)
    )


def number_rows_by_group(
    df: DataFrame,
    group_column: str,
    num_groups: int,
    order_by: Sequence[str | Column],
    key: str = ID,
) -> list[SizedFrame]:
    """Return one numbered table per group using a single sort. Group IDs run from 0 to ``num_groups - 1``."""
    indexed_df, slices = _assign_positions(
        df.orderBy(group_column, *order_by),
        quoted(group_column),
        f"sum({row_bytes(df)})",
    )
    position_sql = _position(slices)
    data_columns = [quoted(name) for name in df.columns if name != group_column]
    tables = []
    for group_id in range(num_groups):
        group_offset = sum(part.rows for part in slices if part.group < group_id)
        row_number_sql = f"{position_sql} - {group_offset} + 1 AS {quoted(key)}"
        group_df = indexed_df.filter(f"{quoted(group_column)} = {group_id}").selectExpr(
            row_number_sql, *data_columns
        )
        tables.append(
            SizedFrame(
                group_df, sum(part.bytes for part in slices if part.group == group_id)
            )
        )
    return tables


def _assign_positions(
    df: DataFrame, group_sql: str = "0", size_sql: str = "0"
) -> tuple[DataFrame, list[_PartitionSlice]]:
    """Checkpoint with a ``_place`` row ID, then collect the row count and ``size_sql`` per partition and group."""
    indexed_df = checkpoint(
        df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    slices_df = indexed_df.groupBy(
        expr(_PARTITION_ID_SQL), expr(f"CAST({group_sql} AS int)")
    ).agg(count("*"), expr(size_sql))
    return indexed_df, [_PartitionSlice(*row) for row in slices_df.collect()]


def _position(slices: Sequence[_PartitionSlice]) -> str:
    """Return a SQL expression that converts ``_place`` to a zero-based global row index."""
    row_counts: Counter[int] = Counter()
    for part in slices:
        row_counts[part.partition] += part.rows
    offsets = accumulate(
        (row_counts[partition] for partition in range(max(row_counts, default=0))),
        initial=0,
    )
    # A single string literal keeps the query plan small regardless of the partition count.
    offsets_sql = f"CAST(split('{','.join(map(str, offsets))}', ',') AS array<bigint>)"
    return f"{offsets_sql}[{_PARTITION_ID_SQL}] + {_PARTITION_OFFSET_SQL}"
