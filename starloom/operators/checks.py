"""Queries that find violations of individual constraints, which Parquet tables do not enforce."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starloom.functions.syntax import any_of, literal, quoted, stack_of
from starloom.functions.text import longer_than
from starloom.model import ID, Field


def exceeds_width(fields: Iterable[Field]) -> str:
    """Return a SQL predicate that is true if any string exceeds its field's declared width."""
    return any_of(
        longer_than(quoted(field.name), field.width)
        for field in fields
        if field.width is not None
    )


def primary_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``reason`` and ``row_count``."""
    quoted_keys = [quoted(name) for name in key_columns]
    has_null = any_of(f"{column} IS NULL" for column in quoted_keys)
    return (
        df.groupBy(*quoted_keys)
        .agg(count("*").alias("row_count"))
        .filter(f"row_count > 1 OR {has_null}")
        .selectExpr(
            *quoted_keys,
            f"IF({has_null}, 'null_key', 'duplicate') AS reason",
            "row_count",
        )
    )


def foreign_key_violations(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str = ID
) -> DataFrame:
    """Return each non-null ``orphan_key`` missing from the parent table, with its ``child_rows`` count."""
    child_keys_df = child_df.groupBy(col(quoted(column)).alias("orphan_key")).agg(
        count("*").alias("child_rows")
    )
    parent_keys_df = parent_df.selectExpr(
        f"{quoted(parent_column)} AS orphan_key"
    ).distinct()
    return child_keys_df.filter("orphan_key IS NOT NULL").join(
        parent_keys_df, "orphan_key", "anti"
    )


def not_null_violations(
    df: DataFrame, required_columns: Sequence[str], origin_columns: Sequence[str]
) -> DataFrame:
    """Return the origin columns, ``null_columns`` and ``null_count`` of rows with a null in a required column."""
    null_checks = {name: f"{quoted(name)} IS NULL" for name in required_columns}
    null_names_sql = ", ".join(
        f"IF({is_null}, {literal(name)}, NULL)" for name, is_null in null_checks.items()
    )
    null_count_sql = " + ".join(
        f"CAST({is_null} AS int)" for is_null in null_checks.values()
    )
    return df.filter(any_of(null_checks.values())).selectExpr(
        *map(quoted, origin_columns),
        f"concat_ws(',', {null_names_sql}) AS null_columns",
        f"{null_count_sql} AS null_count",
    )


def width_violations(
    df: DataFrame, fields: Iterable[Field], origin_columns: Sequence[str]
) -> DataFrame:
    """Return the origin columns, column name, and maximum and actual length of each value that is too long."""
    bounded_fields = [field for field in fields if field.width is not None]
    length_entries = (
        (literal(field.name), field.width, f"char_length({quoted(field.name)})")
        for field in bounded_fields
    )
    return (
        df.filter(exceeds_width(bounded_fields))
        .selectExpr(
            *map(quoted, origin_columns),
            stack_of(length_entries, ["column_name", "max_length", "actual_length"]),
        )
        .filter("actual_length > max_length")
    )
