"""Date dimensions and date key lookups."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import date_key, date_parts, parse_iso_date
from starloom.functions.syntax import quoted
from starloom.model import ID, Calendar
from starloom.operators.checkpoints import measure_size
from starloom.operators.joins import lookup_join

MEMBER_DATE_SQL = "make_date(year, month, day)"


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build a date dimension with one row (``id``, ``day``, ``month``, ``year``) per calendar day."""
    date_sql = f"date_add(DATE '{calendar.first_day}', CAST({ID} - 1 AS int))"
    return spark.range(1, calendar.days + 1, numPartitions=1).selectExpr(
        ID, *date_parts(date_sql)
    )


def with_date_key(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the date key for a date or ``yyyy-M-d`` string column, dropping rows outside the calendar.

    IDs are sequential by day, so the key is computed without a join.
    """
    date_sql = quoted(calendar.source)
    if dict(df.dtypes)[calendar.source] == "string":
        date_sql = parse_iso_date(date_sql)
    return df.filter(calendar.covers(date_sql)).selectExpr(
        "*", f"{calendar.id_of(date_sql)} AS {quoted(calendar.key)}"
    )


def join_on_date(
    df: DataFrame, date_dim_df: DataFrame, column: str, key: str
) -> DataFrame:
    """Join a date column to a stored date dimension and add its ID as ``key``. Works with any ID scheme."""
    return _join_date_dimension(df, quoted(column), date_dim_df, MEMBER_DATE_SQL, key)


def join_on_date_text(
    df: DataFrame,
    date_dim_df: DataFrame,
    column: str,
    key: str,
    match: Literal["date", "text"] = "date",
) -> DataFrame:
    """Like ``join_on_date``, but for a ``yyyy-M-d`` string column.

    ``match="text"`` compares the raw string with each date formatted without padding, as some SQL loads do.
    This drops rows with a zero-padded day or month, and exists only to reproduce such loads.
    """
    if match == "date":
        return _join_date_dimension(
            df, parse_iso_date(quoted(column)), date_dim_df, MEMBER_DATE_SQL, key
        )
    if match == "text":
        return _join_date_dimension(df, quoted(column), date_dim_df, date_key(), key)
    raise ValueError(f"match must be 'date' or 'text', not {match!r}")


def _join_date_dimension(
    df: DataFrame, date_sql: str, date_dim_df: DataFrame, dim_date_sql: str, key: str
) -> DataFrame:
    date_lookup = measure_size(
        date_dim_df.selectExpr(f"{dim_date_sql} AS _day", f"{ID} AS {quoted(key)}")
    )
    return lookup_join(
        df.selectExpr("*", f"{date_sql} AS _day"), date_lookup, ["_day"]
    ).drop("_day")
