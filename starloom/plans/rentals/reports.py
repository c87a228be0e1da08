"""Availability, pricing and geospatial reports for rental listings."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, expr

from starloom.functions.dates import month_start, parse_iso_date
from starloom.functions.numbers import parse_money
from starloom.operators.checkpoints import checkpoint, checkpoint_with_size
from starloom.operators.columns import with_columns_evaluated_once
from starloom.operators.joins import lookup_join, with_group_aggregates
from starloom.operators.ordered import first_per_key, values_at_ranks
from starloom.operators.proximity import (
    VALID_COORDINATES_SQL,
    with_nearby_component,
    with_nearby_totals,
)
from starloom.plans.rentals.model import COORDINATE_COLUMNS, RAW_CALENDAR
from starloom.plans.rentals.staging import (
    staged_hosts,
    staged_listings,
    unavailable_nights,
)
from starloom.sources.tables import read_table


def parse_calendar_nights(calendar: DataFrame) -> DataFrame:
    """Parse the calendar date into a ``night`` column, dropping rows with an invalid date."""
    return with_columns_evaluated_once(
        calendar, {"night": parse_iso_date("date")}
    ).filter("night IS NOT NULL")


def build_monthly_night_bitmasks(calendar: DataFrame) -> DataFrame:
    """Aggregate the calendar into ``listed`` and ``unavailable`` day bitmasks per listing and month.

    The bitwise OR deduplicates nights and reduces the row count about 30x before the shuffle.
    """
    day_bit = "shiftleft(1L, day(night) - 1)"
    return (
        parse_calendar_nights(calendar)
        .groupBy("listing_id", expr(f"{month_start('night')} AS month_start"))
        .agg(
            expr(f"bit_or({day_bit}) AS listed"),
            expr(f"bit_or(IF(available <=> 't', 0, {day_bit})) AS unavailable"),
        )
    )


def occupancy_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unavailable nights per neighbourhood and month.

    Duplicate nights count once, and as unavailable if any duplicate is unavailable. A listing with
    conflicting locations uses the first in sort order. Nights with no matching listing are dropped.
    """
    location_columns = ["city", "neighbourhood_cleansed"]
    listings = staged_listings(spark, data_dir).selectExpr(
        "id AS listing_id", *location_columns
    )
    locations = first_per_key(
        listings, ["listing_id"], [asc_nulls_last(name) for name in location_columns]
    )
    return (
        build_monthly_night_bitmasks(read_table(spark, data_dir, RAW_CALENDAR))
        .join(locations, "listing_id")
        .groupBy(*location_columns, "month_start")
        .agg(
            expr("count(*) AS listings"),
            expr("sum(bit_count(listed)) AS nights"),
            expr("sum(bit_count(unavailable)) AS unavailable_nights"),
        )
        .selectExpr("*", "unavailable_nights / nights AS occupancy")
    )


def unavailable_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each listing's unavailable nights into ranges of consecutive dates.

    Uses gaps-and-islands grouping: within a range, the date minus its row number for the listing is
    constant. The monthly bitmasks are exploded into days only after the last shuffle.
    """
    return (
        build_monthly_night_bitmasks(
            unavailable_nights(read_table(spark, data_dir, RAW_CALENDAR))
        )
        .repartition("listing_id")
        .selectExpr("*", "explode(sequence(0, 30)) AS days")
        .filter("getbit(unavailable, days) = 1")
        .selectExpr("listing_id", "date_add(month_start, days) AS night")
        .selectExpr(
            "*",
            "unix_date(night) - row_number() OVER (PARTITION BY listing_id ORDER BY night) AS stretch",
        )
        .groupBy("listing_id", "stretch")
        .agg(
            expr("min(night) AS first_night"),
            expr("max(night) AS last_night"),
            expr("int(count(*)) AS nights"),
        )
        .drop("stretch")
    )


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each host's listing count, unavailable nights and the value of those nights at list price.

    Listings are deduplicated to their highest price, and each night counts once. ``is_superhost`` is
    null for hosts missing from the hosts file.
    """
    night_counts = (
        build_monthly_night_bitmasks(
            unavailable_nights(read_table(spark, data_dir, RAW_CALENDAR))
        )
        .groupBy(expr("listing_id AS id"))
        .agg(expr("sum(bit_count(unavailable)) AS nights"))
    )
    listings = (
        staged_listings(spark, data_dir)
        .groupBy("host_id", "id")
        .agg(F.max("price").alias("price"))
    )
    hosts = (
        staged_hosts(spark, data_dir)
        .groupBy("host_id")
        .agg(expr("max(host_is_superhost) = 1 AS is_superhost"))
    )
    return (
        lookup_join(
            checkpoint(listings), checkpoint_with_size(night_counts), ["id"], "left"
        )
        .groupBy("host_id")
        .agg(
            expr("count(*) AS listings"),
            expr("coalesce(sum(nights), 0) AS unavailable_nights"),
            expr("coalesce(sum(price * nights), 0D) AS list_value"),
        )
        .join(hosts, "host_id", "left")
    )


def nightly_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the premium of calendar prices over list prices per city and month.

    This measures the seasonal error of a list-price valuation such as ``host_portfolio``.
    ``premium`` is total calendar price divided by total list price over the priced ``nights``. Nights
    and listings are both deduplicated to their highest-priced row.
    """
    listings = (
        staged_listings(spark, data_dir)
        .filter("price > 0")
        .selectExpr("id AS listing_id", "city", "price")
    )
    monthly_prices = (
        parse_calendar_nights(
            read_table(spark, data_dir, RAW_CALENDAR).filter("price IS NOT NULL")
        )
        .groupBy("listing_id", "night")
        .agg(expr(f"max({parse_money('price')}) AS asked"))
        .filter("asked > 0")
        .groupBy("listing_id", expr(f"{month_start('night')} AS month_start"))
        .agg(expr("count(*) AS nights"), expr("sum(asked) AS asked"))
    )
    return (
        monthly_prices.join(
            first_per_key(
                listings, ["listing_id"], [desc("price"), asc_nulls_last("city")]
            ),
            "listing_id",
        )
        .groupBy("city", "month_start")
        .agg(
            expr("sum(nights) AS nights"),
            expr("sum(asked) / sum(price * nights) AS premium"),
        )
    )


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics over a cube of city, property type and room type.

    ``rolled_up`` is the grouping ID: bits 4, 2 and 1 are set when the respective column is rolled up.
    """
    dimensions = ["city", "property_type", "room_type"]
    grouping_sets = [
        ["price", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    price_counts = (
        staged_listings(spark, data_dir)
        .filter("price IS NOT NULL")
        .groupingSets(grouping_sets, "price", *dimensions)
        .agg(expr("int(grouping_id()) AS rolled_up"), expr("count(*) AS count"))
    )
    median_ranks = {"lower": "(total + 1) div 2", "upper": "total div 2 + 1"}
    aggregates = (
        "sum(count) AS row_count",
        "min(price) AS min_price",
        "sum(price * count) / sum(count) AS mean_price",
        "max(price) AS max_price",
    )
    return values_at_ranks(
        price_counts,
        ["rolled_up", *dimensions],
        "price",
        median_ranks,
        *map(expr, aggregates),
    ).selectExpr(
        "rolled_up",
        *dimensions,
        "row_count",
        "min_price",
        "mean_price",
        "lower / 2 + upper / 2 AS median_price",
        "max_price",
    )


def _deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    return checkpoint(
        first_per_key(
            listings.filter(VALID_COORDINATES_SQL).select("id", *columns),
            ["id"],
            columns,
        )
    )


def nearby_comparables(
    spark: SparkSession, data_dir: str, metres: float = 500
) -> DataFrame:
    """Compare each listing's price with the mean price of other nearby listings of the same room type.

    ``comparables`` counts those within a great-circle distance of ``metres``. Listings without a
    price, room type or valid coordinates are excluded.
    """
    priced_listings = staged_listings(spark, data_dir).filter(
        "price IS NOT NULL AND room_type IS NOT NULL"
    )
    listings = _deduplicate_listings(
        priced_listings, "price", "room_type", *COORDINATE_COLUMNS
    )
    return with_nearby_totals(
        listings, metres, "price", within=["room_type"]
    ).selectExpr(
        "id",
        "price",
        "nearby_rows AS comparables",
        "try_divide(nearby_total, nearby_rows) AS mean_nearby_price",
    )


def listing_hotspots(
    spark: SparkSession, data_dir: str, metres: float = 150
) -> DataFrame:
    """Cluster listings by proximity, identifying each cluster by its smallest listing id.

    Clusters are the connected components formed by linking listings at most ``metres`` apart. Every
    listing with valid coordinates is returned with its ``hotspot_id`` and ``hotspot_size``.
    """
    listings = _deduplicate_listings(
        staged_listings(spark, data_dir), *COORDINATE_COLUMNS
    )
    clustered_df = checkpoint(
        with_nearby_component(listings, metres).select("id", "component")
    )
    aggregates = (F.min("id").alias("hotspot_id"), count("*").alias("hotspot_size"))
    return with_group_aggregates(clustered_df, ["component"], *aggregates).drop(
        "component"
    )
