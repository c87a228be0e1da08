"""Data quality checks for the rentals inputs and the rows dropped during the load."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import date_key, parse_iso_date
from starloom.operators.calendars import build_date_dimension, join_on_date_text
from starloom.operators.checks import foreign_key_violations, width_violations
from starloom.operators.columns import union_by_name, union_labelled
from starloom.operators.star import excluded_rows
from starloom.plans.rentals import model
from starloom.plans.rentals.staging import HOSTS_FEED, LISTINGS_FEED, staged_hosts
from starloom.sources.tables import read_table

# Foreign keys as (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    (model.RAW_CALENDAR, "listing_id", model.RAW_LISTINGS, "id"),
    (model.RAW_CALENDAR, "listing_id", model.RAW_EXPORT, "id"),
    (model.RAW_LISTINGS, "host_id", model.RAW_HOSTS, "host_id"),
    (model.RAW_EXPORT, "host_id", model.RAW_HOSTS, "host_id"),
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing and host foreign keys in the raw tables that have no matching parent row.

    For each of the ``RELATIONSHIPS``, returns one row per ``orphan_key`` with the number of
    ``child_rows`` that reference it.
    """
    table_names = (
        model.RAW_CALENDAR,
        model.RAW_LISTINGS,
        model.RAW_EXPORT,
        model.RAW_HOSTS,
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return union_by_name(
        foreign_key_violations(
            tables[child], child_column, tables[parent], parent_column
        ).selectExpr(f"'{child}' AS child_table", f"'{parent}' AS parent_table", "*")
        for child, child_column, parent, parent_column in RELATIONSHIPS
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that exceed the length limit of their target warehouse column.

    Each violation reports the table, the row's ``source_id``, the column, and the maximum and
    actual length in characters.
    """
    violations_by_table = {
        feed.raw_table: width_violations(
            read_table(spark, data_dir, feed.raw_table),
            model.get_length_limited_fields(feed.stage.columns),
            [feed.source_id],
        ).withColumnRenamed(feed.source_id, "source_id")
        for feed in (LISTINGS_FEED, HOSTS_FEED)
    }
    return union_labelled(violations_by_table, "table_name")


def rentals_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged listings and hosts excluded from their dimension, with the reason.

    Lookup joins drop rows silently. This reports each dropped row's ``source_id`` with the first
    matching exclusion rule of its star schema.
    """
    dropped_by_table = {
        star.name: excluded_rows(
            feed.staged(read_table(spark, data_dir, feed.raw_table)), star
        ).selectExpr(f"{feed.source_id} AS source_id", "reason")
        for feed, star in ((LISTINGS_FEED, model.APARTMENT), (HOSTS_FEED, model.HOSTS))
    }
    return union_labelled(dropped_by_table, "table_name")


def date_string_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hosts to the date dimension and flag rows that a join on unpadded date strings would drop.

    ``date_key`` is the sign-up date formatted like ``2011-8-5``. ``text_match`` is false when the
    ``host_since`` string differs from it, as it does for any zero-padded day or month.
    """
    signup_date = parse_iso_date("host_since")
    unpadded_key = date_key(
        f"year({signup_date})", f"month({signup_date})", f"day({signup_date})"
    )
    date_dim = build_date_dimension(spark, model.HOSTS_SINCE)
    return (
        join_on_date_text(
            staged_hosts(spark, data_dir), date_dim, "host_since", model.HOSTS_SINCE.key
        )
        .selectExpr(
            "host_id",
            "host_since",
            model.HOSTS_SINCE.key,
            f"{unpadded_key} AS date_key",
        )
        .selectExpr("*", "host_since = date_key AS text_match")
    )
