"""Aggregate unavailable nights per host and month from a calendar stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import month_start
from starloom.model import Field, Table
from starloom.plans.rentals.reports import parse_calendar_nights
from starloom.plans.rentals.staging import unavailable_nights
from starloom.sinks.keyed import KeyedTable
from starloom.sinks.warehouse import Warehouse
from starloom.streaming.batches import make_totals_writer, deduplicate_stream, start_job

CALENDAR_SCHEMA = "listing_id bigint, date string, available string"

LISTING_OWNERS = Table(
    "listing_owners", (Field("listing_id", "bigint"), Field("host_id", "bigint"))
)
HOST_NIGHTS = Table(
    "host_monthly_nights",
    (
        Field("host_id", "bigint"),
        Field("month_start", "date"),
        Field("unavailable_nights", "bigint"),
        Field("first_night", "date"),
        Field("last_night", "date"),
    ),
)


def get_host_nights_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of unavailable night counts and first and last dates per host and month."""
    aggregations = {
        "unavailable_nights": "sum",
        "first_night": "min",
        "last_night": "max",
    }
    return KeyedTable(warehouse, HOST_NIGHTS, ["host_id", "month_start"], aggregations)


def count_host_nights(
    calendar_df: DataFrame,
    staged_listings_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``host_monthly_nights``, deduplicating by listing and night.

    Each listing is attributed to its lowest host ID. Unmatched listings get a null host ID.
    """
    owners_df = warehouse.store(
        LISTING_OWNERS,
        staged_listings_df.groupBy(expr("id AS listing_id")).agg(
            F.min("host_id").alias("host_id")
        ),
    )
    write_totals = make_totals_writer(get_host_nights_table(warehouse))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_df = batch_df.groupBy(
            "listing_id", expr(f"{month_start('night')} AS month_start")
        ).agg(
            count("*").alias("unavailable_nights"),
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
        )
        write_totals(monthly_df.join(owners_df, "listing_id", "left"), batch_id)

    nights_df = deduplicate_stream(
        parse_calendar_nights(unavailable_nights(calendar_df)), ["listing_id", "night"]
    )
    return start_job("count_host_nights", nights_df, warehouse, write_batch, interval)
