"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, split, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import rebatch_by_bytes
from starloom.operators.columns import unique_column_name

_KERNEL_BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from a single string literal, keeping the query plan small at any length."""
    serialized = ",".join(map(str, values))
    return (split(lit(serialized), ",") if serialized else array()).cast(
        "array<bigint>"
    )


def with_kernel_columns(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    **inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by running ``kernel`` on small batches of rows in an Arrow UDF.

    The kernel receives a non-null ``text`` column and any extra ``inputs``. No other column leaves the JVM.
    """
    _limit_arrow_batch_size(docs)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(rows: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.RecordBatch.from_struct_array(rows)], _KERNEL_BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                pa.record_batch(kernel(batch), arrow_schema).to_struct_array()
                for batch in batches
            ]
        )

    udf_input = struct(
        *(
            column.alias(name)
            for name, column in {"text": text_or_empty(), **inputs}.items()
        )
    )
    result_col = unique_column_name(docs, "computed")
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    result_df = docs.withColumn(
        result_col, arrow_udf(compute, spark_schema).asNondeterministic()(udf_input)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_partitions_in_arrow(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through a kernel, in batches of bounded size."""
    _limit_arrow_batch_size(df)
    return df.mapInArrow(kernel, schema)


def map_groups_in_arrow(
    groups: GroupedData, kernel: Callable[..., pa.Table], schema: str, **kwargs: Any
) -> DataFrame:
    """Apply a kernel to each group as a single Arrow table, forwarding ``kwargs``. Group size must be bounded."""

    def compute(group: pa.Table) -> pa.Table:
        return kernel(group, **kwargs)

    return groups.applyInArrow(compute, schema)


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark's default suits short rows; with documents, each task would hold hundreds of megabytes.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
