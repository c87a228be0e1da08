"""Jobs that span both warehouses: date dimensions and candidate key checks on the raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import null_if_missing
from starloom.model import ID, Calendar
from starloom.operators.calendars import build_date_dimension, with_date_key
from starloom.operators.checks import primary_key_violations
from starloom.operators.columns import apply_cell_rule, union_labelled
from starloom.plans.registry.model import CALENDAR
from starloom.plans.registry.staging import staged_registrations, get_yearly_table_name
from starloom.plans.rentals.model import (
    HOSTS_SINCE,
    RAW_CALENDAR,
    RAW_HOSTS,
    RAW_LISTINGS,
)
from starloom.plans.rentals.staging import staged_hosts
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Warehouse
from starloom.sources.tables import read_table

CANDIDATE_KEYS = {
    RAW_LISTINGS: ("id",),
    RAW_HOSTS: ("host_id",),
    RAW_CALENDAR: ("listing_id", "date"),
    get_yearly_table_name(2021): ("vin", "d_reg"),
}


def check_primary_key(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS,
) -> DataFrame:
    """Validate each raw table's candidate key and return its null or duplicate values as strings.

    Each violation has a ``reason`` (``null_key`` or ``duplicate``) and a ``row_count``. Missing-value
    markers are treated as null. A valid key produces no rows.
    """
    key_indices = range(max(map(len, keys.values())))
    violations = {}
    for table, key_cols in keys.items():
        keys_df = apply_cell_rule(
            read_table(spark, data_dir, table).select(*key_cols), null_if_missing
        )
        key_exprs = (
            f"string({key_cols[i] if i < len(key_cols) else 'NULL'}) AS key_{i + 1}"
            for i in key_indices
        )
        violations[table] = primary_key_violations(keys_df, key_cols).selectExpr(
            *key_exprs, "reason", "row_count"
        )
    return union_labelled(violations, "table_name")


def _count_rows_per_day(
    staged_df: DataFrame, calendar: Calendar, output_dir: str | None
) -> DataFrame:
    spark = staged_df.sparkSession
    days = Warehouse(spark, output_dir).store(
        calendar.table, build_date_dimension(spark, calendar)
    )
    counts = (
        with_date_key(staged_df, calendar)
        .groupBy(calendar.key)
        .count()
        .toDF(ID, "count")
    )
    return days.join(counts, ID, "left").selectExpr(
        *days.columns, "coalesce(count, 0) AS matched_rows"
    )


def dim_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the registry's date dimension and count the staged registrations per day."""
    return _count_rows_per_day(
        staged_registrations(spark, data_dir), calendar, output_dir
    )


def dim_hosts_since(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = HOSTS_SINCE,
) -> DataFrame:
    """Build the host sign-up date dimension and count the staged hosts per day."""
    return _count_rows_per_day(staged_hosts(spark, data_dir), calendar, output_dir)


def calendar_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_calendar: Calendar = CALENDAR,
    hosts_calendar: Calendar = HOSTS_SINCE,
) -> DataFrame:
    """Build both date dimensions for the given date ranges and count the staged rows per day.

    Every day is returned with its ``table_name`` and ``matched_rows``, so gaps and spikes in the
    input stand out.
    """
    root = Warehouse(spark, output_dir).root
    registry, hosts = run_concurrently(
        spark,
        [
            lambda: dim_date(spark, data_dir, root, registry_calendar),
            lambda: dim_hosts_since(spark, data_dir, root, hosts_calendar),
        ],
    )
    return union_labelled(
        {registry_calendar.name: registry, hosts_calendar.name: hosts}, "table_name"
    )
