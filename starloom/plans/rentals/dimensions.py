"""Standalone builds of the rentals dimension tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starloom.functions.syntax import literal
from starloom.model import (
    ID,
    ID_FIELD,
    Field,
    LookupDimension,
    StarSchema,
    Table,
    names,
)
from starloom.operators.checkpoints import checkpoint, measure_size
from starloom.operators.checks import exceeds_width
from starloom.operators.columns import union_labelled
from starloom.operators.dimensions import build_lookups
from starloom.operators.joins import lookup_join
from starloom.operators.keys import with_surrogate_keys
from starloom.operators.star import build_fact_table
from starloom.plans.rentals import model
from starloom.plans.rentals.staging import (
    HOSTS_FEED,
    Feed,
    staged_hosts,
    staged_listings,
)
from starloom.session import run_concurrently
from starloom.sinks.catalog import Namespace
from starloom.sinks.warehouse import Warehouse

AMENITY = Table(
    "dim_amenity",
    (ID_FIELD, Field("amenity"), Field("amenity_listings", "bigint")),
    keyed=True,
)
AMENITY_BRIDGE = Table(
    "bridge_listing_amenity",
    (Field("listing_id", "bigint"), Field("amenity_id", "bigint", parent=AMENITY.name)),
)

# Matches one item of a comma-separated list. Commas inside double quotes are not delimiters.
_LIST_ITEM_PATTERN = literal(r'(?:[^,"]++|"[^"]*+"?+)++')


def quarantine_overlong_rows(feed: Feed, staged: DataFrame) -> dict[Table, DataFrame]:
    """Build the quarantine table for staged rows that exceed a warehouse column's length limit."""
    fields = model.get_length_limited_fields(feed.stage.columns)
    table = Table(
        f"overlong_{feed.kind}",
        (feed.stage.fields[0], *map(Field, names(fields))),
        sparse=True,
    )
    return {table: staged.filter(exceeds_width(fields))}


def union_lookup_members(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Union single-column lookup tables into one DataFrame of ``table_name``, ``id`` and ``member``."""
    return union_labelled(
        {table.name: df.toDF(ID, "member") for table, df in tables.items()},
        "table_name",
    )


def _store_lookups(
    warehouse: Warehouse, staged: DataFrame, lookups: Sequence[LookupDimension]
) -> dict[Table, DataFrame]:
    tables = {
        dimension.table: lookup.rows
        for dimension, lookup in build_lookups(staged, lookups).items()
    }
    warehouse.replace_all(tables)
    return warehouse.read_all(tables)


def rentals_lookup_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the property type, room type, neighbourhood and response time lookups and return their members.

    Surrogate keys are assigned in value order. Nulls are excluded, and values that exceed the column's
    length limit are dropped rather than truncated.
    """
    store_lookups = partial(_store_lookups, Warehouse(spark, output_dir))
    listing_lookups, host_lookups = run_concurrently(
        spark,
        [
            lambda: store_lookups(
                staged_listings(spark, data_dir), model.APARTMENT.lookups
            ),
            lambda: store_lookups(staged_hosts(spark, data_dir), model.HOSTS.lookups),
        ],
    )
    return union_lookup_members(listing_lookups | host_lookups)


def _store_lookup(
    staged: DataFrame, dimension: LookupDimension, output_dir: str | None
) -> DataFrame:
    return _store_lookups(
        Warehouse(staged.sparkSession, output_dir), staged, [dimension]
    )[dimension.table]


def dim_property_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the property type lookup dimension."""
    return _store_lookup(
        staged_listings(spark, data_dir), model.PROPERTY_TYPE, output_dir
    )


def dim_room_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the room type lookup dimension."""
    return _store_lookup(staged_listings(spark, data_dir), model.ROOM_TYPE, output_dir)


def dim_hosts_neighbourhood(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the host neighbourhood lookup dimension."""
    return _store_lookup(staged_hosts(spark, data_dir), model.NEIGHBOURHOOD, output_dir)


def dim_hosts_response_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the host response time lookup dimension."""
    return _store_lookup(staged_hosts(spark, data_dir), model.RESPONSE_TIME, output_dir)


def _store_central_table(
    staged: DataFrame, star: StarSchema, output_dir: str | None
) -> DataFrame:
    return Warehouse(staged.sparkSession, output_dir).store(
        star.table, build_fact_table(staged, star)
    )


def dim_apartment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the apartment dimension with each listing's property type key, room type key and integer sizes.

    Sizes are truncated toward zero, so 1.5 bathrooms become 1. See ``rentals_dropped_rows`` for the
    excluded listings.
    """
    staged = staged_listings(spark, data_dir).select(*model.APARTMENT.source_columns)
    return _store_central_table(checkpoint(staged), model.APARTMENT, output_dir)


def dim_hosts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hosts dimension, with foreign keys for sign-up date, response time and neighbourhood.

    Each staged row that matches all three dimensions produces one row. Rows that exceed a length limit
    are quarantined. See ``rentals_dropped_rows`` for all excluded rows.
    """
    warehouse = Warehouse(spark, output_dir)
    staged = checkpoint(
        staged_hosts(spark, data_dir).select("host_id", *model.HOSTS.source_columns)
    )
    warehouse.replace_all(
        {
            model.HOSTS.table: build_fact_table(staged, model.HOSTS),
            **quarantine_overlong_rows(HOSTS_FEED, staged),
        }
    )
    return warehouse.read(model.HOSTS.table)


def dim_listing_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the price dimension with a surrogate key and the six monetary amounts of each staged listing."""
    return _store_central_table(
        staged_listings(spark, data_dir), model.LISTING_PRICE, output_dir
    )


def dim_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the listings dimension with a surrogate key and the coordinates of each staged listing."""
    return _store_central_table(
        staged_listings(spark, data_dir), model.LISTINGS, output_dir
    )


def build_location_tables(staged: DataFrame) -> dict[Table, DataFrame]:
    """Build the location and listings dimensions, generating surrogate keys once as their rows are identical."""
    return dict.fromkeys(
        (model.LOCATION.table, model.LISTINGS.table),
        build_fact_table(staged, model.LOCATION),
    )


def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location and listings dimensions and return their union, labelled by ``table_name``."""
    warehouse = Warehouse(spark, output_dir)
    tables = build_location_tables(staged_listings(spark, data_dir))
    warehouse.replace_all(tables)
    return union_labelled(
        {table.name: warehouse.read(table) for table in tables}, "table_name"
    )


def insert_select(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load a catalog table of prices in two inserts, with the second continuing from the first's maximum id.

    The first scrape supplies all six amounts, and the second only the price and cleaning fee.
    """
    namespace = Namespace(spark, database)
    table = model.LISTING_PRICE.table
    namespace.insert(
        table, staged_listings(spark, data_dir).select(*model.AMOUNT_COLUMNS)
    )
    second_scrape_df = staged_listings(spark, data_dir, model.RAW_EXPORT).select(
        "cleaning_fee", "price"
    )
    previous_max_id = namespace.insert(table, second_scrape_df)
    return namespace.read(table.name).selectExpr(
        ID, f"IF({ID} <= {previous_max_id}, 1, 2) AS insert_no", *model.AMOUNT_COLUMNS
    )


def listing_amenity_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the amenity lists into an amenity dimension and a listing-to-amenity bridge table.

    Returns the bridge table, one row per listing and amenity, with the amenity's name and the number
    of listings that offer it.
    """
    warehouse = Warehouse(spark, output_dir)
    items_expr = f"regexp_extract_all(substr(amenities, 2, char_length(amenities) - 2), {_LIST_ITEM_PATTERN}, 0)"
    listing_amenities_df = checkpoint(
        staged_listings(spark, data_dir)
        .filter("startswith(amenities, '{') AND endswith(amenities, '}')")
        .selectExpr("id AS listing_id", f"explode({items_expr}) AS item")
        .selectExpr("listing_id", """trim(replace(item, '"', '')) AS amenity""")
        .filter("amenity <> ''")
        .distinct()
    )
    amenity_counts_df = listing_amenities_df.groupBy("amenity").agg(
        count("*").alias("amenity_listings")
    )
    amenity_dim_df = warehouse.store(
        AMENITY, with_surrogate_keys(amenity_counts_df, ["amenity"])
    )
    amenity_lookup = measure_size(amenity_dim_df.withColumnRenamed(ID, "amenity_id"))
    bridge_df = warehouse.store(
        AMENITY_BRIDGE, lookup_join(listing_amenities_df, amenity_lookup, ["amenity"])
    )
    return lookup_join(bridge_df, amenity_lookup, ["amenity_id"]).select(
        "listing_id", "amenity", "amenity_id", "amenity_listings"
    )
