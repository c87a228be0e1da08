"""Individual steps of the rentals load, runnable in isolation to inspect their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.casts import CellRule
from starloom.functions.dates import date_key, date_parts
from starloom.functions.numbers import parse_integer, parse_money, parse_percent
from starloom.functions.text import flag_to_int
from starloom.model import ID, Calendar, Field
from starloom.operators.calendars import build_date_dimension
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import (
    conform_to_schema,
    apply_cell_rule,
    select_and_rename,
    split_table,
    drop_rows_with_nulls,
)
from starloom.operators.dimensions import build_lookups, distinct_members
from starloom.operators.integrity import table_totals
from starloom.operators.joins import lookup_join
from starloom.plans.rentals import model
from starloom.plans.rentals.loads import EXPORT_PARTS
from starloom.plans.rentals.reports import parse_calendar_nights
from starloom.plans.rentals.staging import (
    CALENDAR_FEED,
    HOSTS_FEED,
    staged_listings,
    unavailable_nights,
)
from starloom.sinks.catalog import Namespace
from starloom.sinks.csv_files import LINE_END, write_csv
from starloom.sinks.publishing import publish_star, read_star
from starloom.sinks.warehouse import Warehouse
from starloom.sources.csv_files import read_regular_csv
from starloom.sources.tables import read_table, table_path

_NIGHTS_PER_LISTING_SQL = (
    "SELECT listing_id, count(*) AS staged_rows FROM {nights} GROUP BY listing_id"
)


def _convert_columns(
    raw_df: DataFrame, key_column: str, columns: Sequence[str], rule: CellRule
) -> DataFrame:
    return apply_cell_rule(raw_df.select(key_column, *columns), rule, columns)


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six amount columns of the raw listings; missing or invalid values become null."""
    return _convert_columns(
        read_table(spark, data_dir, model.RAW_LISTINGS),
        "id",
        model.AMOUNT_COLUMNS,
        parse_money,
    )


def parsed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two percentage columns of the raw hosts; missing or invalid values become null."""
    return _convert_columns(
        read_table(spark, data_dir, model.RAW_HOSTS),
        "host_id",
        model.RATE_COLUMNS,
        parse_percent,
    )


def parsed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three flag columns of the raw hosts to 0 or 1."""
    return _convert_columns(
        read_table(spark, data_dir, model.RAW_HOSTS),
        "host_id",
        model.FLAG_COLUMNS,
        flag_to_int,
    )


def cast_sizes_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged size columns to int, truncating 1.5 bathrooms to 1 and dropping rows that overflow."""
    in_range_df = staged_listings(spark, data_dir).filter(f"NOT {model.SIZE_OVERFLOW}")
    return conform_to_schema(
        in_range_df,
        [Field("id", "bigint"), *(Field(name, "int") for name in model.SIZE_COLUMNS)],
    )


def select_night_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the two key columns of a night, without deduplicating."""
    return select_and_rename(
        read_table(spark, data_dir, model.RAW_CALENDAR),
        {"listing_id": "listing_id", "date": "night"},
    )


def filter_unavailable_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw calendar rows whose ``available`` flag is not ``t``, including nulls."""
    return unavailable_nights(read_table(spark, data_dir, model.RAW_CALENDAR))


def format_unpadded_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid night as a date key without zero padding, as used for string matching."""
    nights = parse_calendar_nights(read_table(spark, data_dir, model.RAW_CALENDAR))
    return nights.selectExpr("*", *date_parts("night")).selectExpr(
        "listing_id", "date", f"{date_key()} AS date_key"
    )


def build_nights_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the earliest to the latest night in the availability file."""
    nights = parse_calendar_nights(read_table(spark, data_dir, model.RAW_CALENDAR))
    start_date, end_date = nights.selectExpr("min(night)", "max(night)").first()
    if start_date is None:
        return build_date_dimension(spark, model.HOSTS_SINCE).filter("false")
    return build_date_dimension(
        spark, Calendar("dim_nights", "night_id", "night", start_date, end_date)
    )


def filter_listings_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the staged listings that have both a property type and a room type."""
    type_columns = ["property_type", "room_type"]
    return drop_rows_with_nulls(
        staged_listings(spark, data_dir).select("id", *type_columns), type_columns
    )


def distinct_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null property types, without enforcing a length limit."""
    return distinct_members(
        staged_listings(spark, data_dir),
        model.PROPERTY_TYPE.columns,
        null_is_member=False,
    )


def lookup_room_type_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged listing's room type key, dropping listings without a room type."""
    listings = checkpoint(
        staged_listings(spark, data_dir).selectExpr("id AS listing_id", "room_type")
    )
    lookup_df = build_lookups(listings, [model.ROOM_TYPE])[model.ROOM_TYPE]
    return lookup_join(listings, lookup_df, ["room_type"]).withColumnRenamed(
        ID, model.ROOM_TYPE.key
    )


def extract_hosts_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the wide export and return its hosts, one row per listing."""
    return split_table(read_table(spark, data_dir, model.RAW_EXPORT), EXPORT_PARTS)[
        HOSTS_FEED.kind
    ]


def export_hosts_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw hosts to CSV and read the written files back."""
    path = Warehouse(spark, output_dir).path("hosts.csv")
    write_csv(
        read_table(spark, data_dir, model.RAW_HOSTS),
        path,
        inputs=[table_path(data_dir, model.RAW_HOSTS)],
    )
    return apply_cell_rule(
        read_regular_csv(spark, path, model.CSV, LINE_END), parse_integer, ["host_id"]
    )


def count_staged_nights_with_sql(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Stage the calendar in a catalog table and count the rows per listing with SQL."""
    namespace = Namespace(spark, database)
    table_name = model.STAGE_CALENDAR.name
    namespace.overwrite(
        table_name,
        CALENDAR_FEED.staged(read_table(spark, data_dir, model.RAW_CALENDAR)),
    )
    return namespace.query(_NIGHTS_PER_LISTING_SQL, nights=table_name)


def rebuild_apartment_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and overwrite only the apartment dimension and its two parent tables, and return row counts."""
    warehouse = Warehouse(spark, output_dir)
    staged_df = checkpoint(
        staged_listings(spark, data_dir).select(*model.APARTMENT.source_columns)
    )
    publish_star(warehouse, model.APARTMENT, staged_df)
    return table_totals(read_star(warehouse, model.APARTMENT)).select(
        "table_name", "row_count", "max_id"
    )
