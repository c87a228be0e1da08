"""Standalone jobs that build the registry's dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import ID, LookupDimension
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import union_labelled
from starloom.operators.dimensions import (
    build_lookups,
    lookup_case_insensitive,
    build_case_insensitive_dimension,
)
from starloom.operators.keys import with_surrogate_keys
from starloom.operators.star import build_fact_table
from starloom.plans.registry import model
from starloom.plans.registry.staging import staged_registrations, stored_registrations
from starloom.sinks.warehouse import Warehouse


def fact_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table: eleven dimension keys and the plate number per staged row in the calendar range.

    The keys reference dimensions built from all staged rows, and lookups are null-safe. Rows are
    therefore dropped only if their date is null or outside the calendar range.
    """
    fact_df = build_fact_table(stored_registrations(spark, data_dir), model.STAR)
    return Warehouse(spark, output_dir).store(model.STAR.table, fact_df)


def registry_lookup_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the nine small dimensions in one pass and return their members as strings.

    Each dimension is written with its own schema. The result has one row per member, with ``table_name``,
    ``id``, ``value_1`` and ``value_2`` (null for single-column dimensions).
    """
    warehouse = Warehouse(spark, output_dir)
    lookups = build_lookups(staged_registrations(spark, data_dir), model.SMALL_LOOKUPS)
    tables = {dimension.table: lookup.rows for dimension, lookup in lookups.items()}
    warehouse.replace_all(tables)
    members_by_table = {}
    for table, df in warehouse.read_all(tables).items():
        first_column, second_column = [*table.columns[1:], "NULL"][:2]
        members_by_table[table.name] = df.selectExpr(
            ID,
            f"string({first_column}) AS value_1",
            f"string({second_column}) AS value_2",
        )
    return union_labelled(members_by_table, "table_name")


def _build_and_store_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dimension: LookupDimension,
) -> DataFrame:
    lookups = build_lookups(staged_registrations(spark, data_dir), [dimension])
    return Warehouse(spark, output_dir).store(dimension.table, lookups[dimension].rows)


def dim_car_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vehicle dimension, which is nearly as large as the fact table.

    Each member is a distinct combination of VIN, engine capacity, weights and year of manufacture, so
    vehicles without a VIN share a member when their other attributes match.
    """
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_INFO)


def dim_car_brand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the make and model dimension."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_BRAND)


def dim_car_color(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the colour dimension."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_COLOR)


def dim_car_kind(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vehicle kind dimension."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_KIND)


def dim_car_body(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the body style dimension."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_BODY)


def dim_car_purpose(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vehicle purpose dimension."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_PURPOSE)


def dim_car_fuel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fuel type dimension."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CAR_FUEL)


def dim_operation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension of operation codes and names."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.OPERATION)


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension of owner categories and territories."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.CUSTOMER)


def dim_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension of office codes and names."""
    return _build_and_store_dimension(spark, data_dir, output_dir, model.DEPARTMENT)


def dimension_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the make and model dimension, emulating a collation that ignores case and trailing spaces.

    Each member uses its lexicographically smallest variant. ``spellings`` counts the merged variants
    and ``registrations`` counts their source rows.
    """
    columns = model.CAR_BRAND.columns
    variants_df = checkpoint(
        staged_registrations(spark, data_dir).groupBy(*columns).count()
    )
    dimension_df = build_case_insensitive_dimension(variants_df, columns).drop(
        "row_count"
    )
    resolved_df = lookup_case_insensitive(variants_df, dimension_df, columns, ID)
    return dimension_df.join(
        resolved_df.groupBy(ID).agg(F.sum("count").alias("registrations")), ID
    )


def numbered_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys from 1 to all staged rows, ordered by office, date, file and line.

    File and line break all ties, so the keys are deterministic and even the busiest office is
    distributed across many tasks.
    """
    staged_df = checkpoint(
        staged_registrations(spark, data_dir).select(*model.LINE, "dep_code", "d_reg")
    )
    return with_surrogate_keys(staged_df, ["dep_code", "d_reg", *model.LINE])
