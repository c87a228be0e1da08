"""Streaming jobs that update the registry tables from incoming archives and registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from starloom.model import Field, Table, names
from starloom.plans.registry.deliveries import STAGED_DELIVERIES, build_delivery_tables
from starloom.plans.registry.model import (
    COLUMNS,
    HAS_FULL_VIN,
    LINE,
    LINE_FIELDS,
    IN_CALENDAR_RANGE,
    RAW_SCHEMA,
    RULES,
    STAGE_REGISTRATIONS,
    STAR,
)
from starloom.plans.registry.staging import build_staging_tables
from starloom.sinks.keyed import KeyedTable
from starloom.sinks.publishing import extend_star, read_star
from starloom.sinks.warehouse import Warehouse
from starloom.streaming.batches import (
    make_totals_writer,
    deduplicate_stream,
    read_landing,
    start_job,
)

ARCHIVE_SCHEMA = "url string, content binary"

OFFICE_COUNTS = Table(
    "office_daily_counts",
    (
        Field("dep_code", "int"),
        Field("d_reg", "date"),
        Field("delivered_rows", "bigint"),
        Field("registrations", "bigint"),
    ),
)
# A vehicle's latest registration is the maximum when ordered by the first three fields.
_LATEST_FIELDS = (
    Field("d_reg", "date"),
    *LINE_FIELDS,
    Field("oper_code"),
    Field("reg_addr_koatuu"),
    Field("n_reg_new"),
)
VEHICLE_STATE = Table(
    "vehicle_state",
    (
        Field("vin"),
        Field(
            "latest",
            f"struct<{','.join(f'{field.name}:{field.type}' for field in _LATEST_FIELDS)}>",
        ),
        Field("first_day", "date"),
        Field("row_count", "bigint"),
    ),
)


def read_registration_stream(
    spark: SparkSession, landing_dir: str, year: int, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream one year's raw registrations from a landing directory, tagged with ``file_year``."""
    return read_landing(spark, landing_dir, RAW_SCHEMA, max_batch_bytes).withColumn(
        "file_year", lit(year)
    )


def stage_archives(
    archives_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    into_star: bool = False,
) -> StreamingQuery:
    """Stage records from incoming archives exactly once, quarantining invalid records and archives.

    If ``into_star`` is set, each staged batch is also loaded into the star schema.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"archives-{batch_id}"
        warehouse.write_batches(build_delivery_tables(batch_df), delivery_id)
        if into_star:
            extend_star(
                warehouse,
                STAR,
                warehouse.read_batches(STAGED_DELIVERIES, [delivery_id]),
                delivery_id,
            )

    return start_job("stage_archives", archives_df, warehouse, write_batch, interval)


def load_star(
    registrations_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stage incoming registrations and load the star schema, writing new dimension members before facts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"registrations-{batch_id}"
        warehouse.write_batches(build_staging_tables(batch_df), delivery_id)
        extend_star(
            warehouse,
            STAR,
            warehouse.read_batches(STAGE_REGISTRATIONS, [delivery_id]),
            delivery_id,
        )

    return start_job("load_star", registrations_df, warehouse, write_batch, interval)


def get_office_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of delivered row counts and distinct registration counts per office and day."""
    aggregations = {"delivered_rows": "sum", "registrations": "sum"}
    return KeyedTable(warehouse, OFFICE_COUNTS, ["dep_code", "d_reg"], aggregations)


def _get_vehicle_totals_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse,
        VEHICLE_STATE,
        ["vin"],
        {"latest": "max", "first_day": "min", "row_count": "sum"},
    )


def vehicle_state(warehouse: Warehouse) -> DataFrame:
    """Read each vehicle's latest registration, first registration date and row count."""
    return (
        _get_vehicle_totals_table(warehouse)
        .read()
        .select("vin", "latest.*", "first_day", "row_count")
        .drop(*LINE)
    )


def track_vehicles(
    registrations_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``vehicle_state``.

    The latest registration is computed with ``max``, so arrival order doesn't matter. The table merges
    batches itself, which avoids keeping a second copy of every vehicle in a streaming state store.
    """
    updates_df = (
        RULES.accepted(registrations_df, LINE)
        .filter(f"{HAS_FULL_VIN} AND {IN_CALENDAR_RANGE}")
        .selectExpr(
            "vin",
            f"struct({', '.join(names(_LATEST_FIELDS))}) AS latest",
            "d_reg AS first_day",
            "1 AS row_count",
        )
    )
    return start_job(
        "track_vehicles",
        updates_df,
        warehouse,
        make_totals_writer(_get_vehicle_totals_table(warehouse)),
        interval,
    )
