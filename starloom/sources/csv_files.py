"""Readers for CSV files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.functions.syntax import first_matching_label, quoted
from starloom.functions.text import null_if_missing
from starloom.operators.columns import (
    with_columns_evaluated_once,
    apply_cell_rule,
    require_columns,
)
from starloom.operators.staging import MALFORMED, MALFORMED_REASON
from starloom.sources.csv_records import read_records
from starloom.sources.csv_text import Dialect
from starloom.storage import new_temp_path, list_names


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_path`` and full ``file_text`` of every CSV file at or under a path.

    Combine with ``csv_text.split_text_blocks`` to read any number of files that each have their own header.
    Spark limits each file to 2 GB; use ``read_csv`` for larger files.
    """
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS file_path", "value AS file_text")


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    columns: Iterable[str] | None = None,
    row_limit: int | None = None,
) -> DataFrame:
    """Read a CSV file of any size, or a directory of part files with the same header, as strings with missing values null.

    Each file is read in parallel, and line breaks in quoted cells are preserved exactly. Records are parsed
    once and materialized. ``record_no`` numbers them in file order, and ``row_limit`` keeps only the first N.
    ``columns`` selects a subset of columns, in file order, and raises if any is missing.

    A record with too many cells or an unclosed quote has its raw text in ``malformed_record`` and the reason in
    ``malformed_reason``, which staging uses to reject it.
    """
    records_df = read_records(spark, path, dialect).withColumn(
        "cells", expr(dialect.cells("record"))
    )
    headers = (
        records_df.filter("record_no = 0")
        .select("cells", "unclosed")
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or headers[0].unclosed:
        raise ValueError(f"{path} has no header, or parts whose headers differ")
    names = headers[0].cells
    selected = set(names if columns is None else columns)
    cell_exprs = [
        f"get(values, {index}) AS {quoted(name)}"
        for index, name in enumerate(names)
        if name in selected
    ]
    reason = first_matching_label(
        [
            ("unclosed_quote", "unclosed"),
            ("too_many_cells", f"size(values) > {len(names)}"),
        ]
    )
    body_df = records_df.filter(
        col("record_no") > 0
        if row_limit is None
        else col("record_no").between(1, row_limit)
    )
    parsed_df = with_columns_evaluated_once(
        body_df, {"values": dialect.values("cells")}
    ).selectExpr(
        "record_no",
        *cell_exprs,
        f"IF({reason} IS NULL, NULL, record) AS {MALFORMED}",
        f"{reason} AS {MALFORMED_REASON}",
    )
    require_columns(parsed_df, selected)
    temp_path = new_temp_path(spark, "records")
    parsed_df.write.parquet(temp_path, compression="zstd")
    return spark.read.schema(parsed_df.schema).parquet(temp_path)


def read_regular_csv(
    spark: SparkSession, path: str, dialect: Dialect, line_sep: str | None = None
) -> DataFrame:
    """Read machine-generated CSV files faster than ``read_csv``, without materializing or numbering records.

    A record that doesn't match the header fails the job. Cells may contain line breaks only if
    ``line_sep`` is given, in which case each part file is read by a single task.
    """
    reader = spark.read.options(
        sep=dialect.separator, header=True, escape='"', columnPruning=False
    )
    df = reader.csv(
        path,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=bool(line_sep),
        lineSep=line_sep,
    )
    return apply_cell_rule(df, lambda cell: null_if_missing(cell, dialect.markers))


def list_source_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the files and part-file directories in an input directory, excluding hidden ones."""
    names = [
        name for name in list_names(spark, directory) if not name.startswith(("_", "."))
    ]
    if not names:
        raise FileNotFoundError(f"There are no files in {directory}")
    return names
