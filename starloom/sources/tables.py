"""Readers for raw input tables stored as ``<data_dir>/<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.syntax import literal, quoted

SCAN_PARTITIONS_SETTING = "spark.starloom.scanPartitions"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Mapping[int, str],
    schema: str,
    key_column: str,
) -> DataFrame:
    """Read several raw tables in one scan, prepending ``key_column`` with each table's key in ``tables``.

    Columns are matched to ``schema`` by name, and columns missing from a table are null.
    Unlike a union, a single scan is planned once and compiled together with downstream operators.
    """
    df = spark.read.schema(schema).parquet(
        *(table_path(data_dir, name) for name in tables.values())
    )
    when_clauses = (
        f"WHEN contains(_metadata.file_path, {literal(table_path('', name))}) THEN {key}"
        for key, name in tables.items()
    )
    return df.selectExpr(
        f"CASE {' '.join(when_clauses)} END AS {quoted(key_column)}", "*"
    )


def repartition_scan(df: DataFrame, *unique_columns: str) -> DataFrame:
    """Repartition raw input into ``spark.starloom.scanPartitions`` partitions, if configured.

    A Parquet row group is read by one task, so this only helps when the input has a few very large row groups.
    Hash partitioning on ``unique_columns`` avoids the sort that round-robin partitioning needs for determinism.
    """
    num_partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_SETTING, None)
    return (
        df.repartition(int(num_partitions), *unique_columns) if num_partitions else df
    )
