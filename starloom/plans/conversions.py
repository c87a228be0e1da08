"""Type conversion of raw columns with caller-supplied rules. Unparseable values either fail or become null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starloom.functions.dates import parse_date, parse_iso_date
from starloom.functions.numbers import parse_money, parse_percent
from starloom.model import Field, Table
from starloom.operators.columns import union_by_name
from starloom.operators.conversions import ConversionError, convert_column
from starloom.plans.registry.model import YEARS
from starloom.plans.registry.staging import get_yearly_table_name
from starloom.plans.rentals.model import (
    AMOUNT_COLUMNS,
    RATE_COLUMNS,
    RAW_HOSTS,
    RAW_LISTINGS,
)
from starloom.session import map_concurrently
from starloom.sinks.warehouse import Warehouse
from starloom.sources.tables import read_table


def strict_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = ("yyyy-M-d", "M.d.yyyy", "d.M.yyyy"),
    strict: bool = True,
) -> DataFrame:
    """Convert and store each amount, rate and date column, and report which failed and on what value.

    Registration dates use the first matching format in ``date_formats``. If ``strict`` is false, unparseable values
    are stored as null instead of failing. The cell counts and ``checksum`` always come from the lenient conversion.
    """
    warehouse = Warehouse(spark, output_dir)
    parsers = {
        **{(RAW_LISTINGS, column): parse_money for column in AMOUNT_COLUMNS},
        (RAW_LISTINGS, "first_review"): parse_iso_date,
        **{(RAW_HOSTS, column): parse_percent for column in RATE_COLUMNS},
        **{
            (get_yearly_table_name(year), "d_reg"): partial(
                parse_date, formats=date_formats
            )
            for year in YEARS
        },
    }

    def convert_and_report(source: tuple[str, str]) -> DataFrame:
        table, column = source
        raw_df = read_table(spark, data_dir, table)
        lenient_df = convert_column(raw_df, column, parsers[source])
        failed_value = None
        stored_rows = 0
        data_type = dict(lenient_df.dtypes)["value"]
        try:
            converted_df = convert_column(
                raw_df, column, parsers[source], strict
            ).select(col("value").alias(column))
            stored_rows = warehouse.store(
                Table(f"{table}_{column}", (Field(column, data_type),)), converted_df
            ).count()
        except ConversionError as error:
            failed_value = error.text
        return lenient_df.agg(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            expr("count(value) AS readable_cells"),
            expr("count(text) - count(value) AS unreadable_cells"),
            expr(
                f"double(coalesce(sum({'unix_date(value)' if data_type == 'date' else 'value'}), 0)) AS checksum"
            ),
            lit(failed_value is not None).alias("stopped"),
            lit(failed_value).cast("string").alias("stopped_on"),
            lit(stored_rows).cast("bigint").alias("stored_rows"),
        )

    return union_by_name(map_concurrently(spark, convert_and_report, parsers).values())
