"""Order-dependent operators that avoid shuffling an entire group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, spark_partition_id, struct

from starloom.functions.syntax import quoted
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import unique_column_name
from starloom.operators.joins import equi_join
from starloom.operators.keys import with_surrogate_keys

_HISTOGRAM_BINS = 512


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    rank_column = unique_column_name(df, "rank")
    return (
        df.withColumn(rank_column, row_number)
        .filter(f"{rank_column} = 1")
        .drop(rank_column)
    )


def first_rows(df: DataFrame, position_column: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``position_column``, a unique integer that may have gaps.

    ``orderBy().limit()`` would move them all through one task. Instead, a few small histograms locate
    the cutoff position, which is applied as a filter that can be pushed down to the scan.
    """
    if limit < 1:
        raise ValueError("The number of rows to keep must be at least 1")
    position = col(quoted(position_column))
    range_stats = (F.min(position), F.max(position), count(position))
    low, high, row_count = df.agg(*range_stats).first()
    if row_count <= limit:
        return df
    while row_count > limit and low < high:
        bin_id = expr(
            f"{quoted(position_column)} div {(high - low) // _HISTOGRAM_BINS + 1} AS bin"
        )
        bins = (
            df.filter(position.between(low, high))
            .groupBy(bin_id)
            .agg(*range_stats)
            .drop("bin")
            .collect()
        )
        bins.sort(reverse=True)
        low, high, row_count = bins.pop()
        while row_count < limit:
            limit -= row_count
            low, high, row_count = bins.pop()
    return df.filter(position <= high)


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = 1024,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group (null for the first row).

    Equivalent to ``lag``, but scales to groups of any size. Rows are numbered and split into fixed-size
    blocks, and the last row of each block is replicated into the next.
    """
    indexed_df = with_surrogate_keys(df, [*by, *order_by], key="_row", start=0)
    block_id_sql = f"_row div {block_rows}"
    blocks_df = indexed_df.selectExpr(
        "*", f"explode(sequence({block_id_sql}, (_row + 1) div {block_rows})) AS _block"
    )
    previous = lag(struct(*columns)).over(
        Window.partitionBy("_block", *by).orderBy("_row")
    )
    return (
        blocks_df.withColumn("previous", previous)
        .filter(f"_block = {block_id_sql}")
        .drop("_row", "_block")
    )


def values_at_ranks(
    histogram_df: DataFrame,
    by: Sequence[str],
    value_column: str,
    ranks: Mapping[str, str],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact order statistics per group from distinct values and their ``count``.

    ``ranks`` maps each output column to a SQL expression for a 1-based rank in terms of the group's ``total``.
    Values are range-partitioned, so a group may span any number of partitions; the window over a whole
    group processes only one subtotal per partition. Any extra ``aggregates`` are included in the result.
    """
    partitioned_df = checkpoint(
        histogram_df.orderBy(*by, value_column).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.sum("count").alias("_subtotal"))
        .withColumns(
            {
                "_before": F.sum("_subtotal").over(group_window.orderBy("_slice"))
                - col("_subtotal"),
                "total": F.sum("_subtotal").over(group_window),
            }
        )
    )
    local_running_count = F.sum("count").over(
        Window.partitionBy(*by, "_slice").orderBy(value_column)
    )
    cumulative_df = equi_join(
        partitioned_df, offsets_df, [*by, "_slice"], null_safe=True
    ).withColumn("_reached", col("_before") + local_running_count)
    statistic_exprs = (
        f"min({quoted(value_column)}) FILTER (WHERE _reached >= {rank}) AS {name}"
        for name, rank in ranks.items()
    )
    return cumulative_df.groupBy(*by).agg(*aggregates, *map(expr, statistic_exprs))
