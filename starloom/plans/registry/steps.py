"""Individual steps of the registry load, runnable in isolation to inspect each transformation."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import dates, text
from starloom.model import ID, Field, StarSchema
from starloom.operators.calendars import build_date_dimension, join_on_date
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import (
    add_missing_columns,
    apply_cell_rule,
    union_labelled,
)
from starloom.operators.dimensions import build_lookups, distinct_members
from starloom.operators.joins import lookup_join
from starloom.operators.star import build_fact_table
from starloom.plans.registry.deliveries import ARCHIVES
from starloom.plans.registry.model import (
    CALENDAR,
    COLUMNS,
    CUSTOMER,
    DEPARTMENT,
    LINE,
    LINE_FIELDS,
    OPERATION,
    STAGE_REGISTRATIONS,
)
from starloom.plans.registry.staging import (
    raw_registrations,
    staged_registrations,
    read_yearly_tables,
)
from starloom.sinks.catalog import Namespace
from starloom.sources.tables import read_table

VISITS = StarSchema(
    "office_visits", (*LINE_FIELDS, OPERATION, CUSTOMER, DEPARTMENT, CALENDAR)
)


def list_expected_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected CSV file name for each archive."""
    member_name_expr = text.archive_member_name("url")
    return read_table(spark, data_dir, ARCHIVES).selectExpr(
        "url", f"{member_name_expr} AS member_name"
    )


def files_with_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly files under a common schema, filling missing columns with nulls."""
    aligned_by_year = {
        year: add_missing_columns(df, map(Field, COLUMNS)).select("line_no", *COLUMNS)
        for year, df in read_yearly_tables(spark, data_dir).items()
    }
    return union_labelled(aligned_by_year, "file_year")


def blank_lone_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw values that are exactly ``.0`` with an empty string."""
    return apply_cell_rule(raw_registrations(spark, data_dir), text.replace_cell_value)


def remove_raw_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove apostrophes from all raw values."""
    return apply_cell_rule(raw_registrations(spark, data_dir), text.strip_apostrophes)


def replace_commas_with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace commas with periods in all raw values."""
    return apply_cell_rule(raw_registrations(spark, data_dir), text.comma_to_point)


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its parsed date, which is null if parsing fails."""
    return raw_registrations(spark, data_dir).selectExpr(
        *LINE, "d_reg", f"{dates.parse_date('d_reg')} AS day"
    )


def iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each staged date as a zero-padded ISO string."""
    return staged_registrations(spark, data_dir).selectExpr(
        *LINE, f"{dates.format_date('d_reg')} AS d_reg"
    )


def split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each staged date into day, month and year."""
    return staged_registrations(spark, data_dir).selectExpr(
        *LINE, *dates.date_parts("d_reg")
    )


def typed_catalog_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Append the staged rows to a catalog table created with the declared schema."""
    namespace = Namespace(spark, database)
    namespace.append(STAGE_REGISTRATIONS, staged_registrations(spark, data_dir))
    return namespace.read(STAGE_REGISTRATIONS.name)


def distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs of owner category and territory, including nulls."""
    return distinct_members(staged_registrations(spark, data_dir), CUSTOMER.columns)


def lookup_owner_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's owner key, using a null-safe join so that no rows are dropped."""
    staged_df = checkpoint(
        staged_registrations(spark, data_dir).select(*LINE, *CUSTOMER.columns)
    )
    owner_lookup = build_lookups(staged_df, [CUSTOMER])[CUSTOMER]
    return lookup_join(
        staged_df, owner_lookup, CUSTOMER.columns, null_safe=True
    ).withColumnRenamed(ID, CUSTOMER.key)


def lookup_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged rows to the date dimension on day, month and year."""
    staged_df = staged_registrations(spark, data_dir).select(*LINE, "d_reg")
    return join_on_date(
        staged_df, build_date_dimension(spark, CALENDAR), "d_reg", CALENDAR.key
    )


def lookup_visit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the operation, owner, office and date keys, keeping each row's file year and line number."""
    return build_fact_table(
        checkpoint(
            staged_registrations(spark, data_dir).select(*VISITS.source_columns)
        ),
        VISITS,
    )
