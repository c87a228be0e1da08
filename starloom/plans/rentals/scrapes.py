"""Deduplication, upserts and change detection for scraped listings and hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from starloom.functions.dates import parse_iso_date
from starloom.functions.hashes import tuple_digest
from starloom.functions.syntax import first_matching_label
from starloom.model import Field, Table
from starloom.operators.checkpoints import (
    checkpoint_as_parquet,
    checkpoint_with_metric,
    checkpoint_with_size,
)
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import first_per_key
from starloom.plans.rentals.model import (
    LISTING_COLUMNS,
    LISTING_RULES,
    RAW_EXPORT,
    RAW_LISTINGS,
)
from starloom.plans.rentals.staging import staged_hosts, staged_listings
from starloom.sinks.keyed import KeyedTable
from starloom.sinks.warehouse import Warehouse

CURRENT_LISTINGS = Table(
    "current_listings", (*LISTING_RULES.fields, Field("digest", "binary"))
)
COMPARED_COLUMNS = ("price", "accommodates", "room_type")
HOST_VARIANT_COLUMNS = (
    "host_name",
    "host_since",
    "host_neighbourhood",
    "host_response_time",
    "host_response_rate",
    "host_is_superhost",
)

_SCRAPED_ON = parse_iso_date("last_scraped")


def get_latest_listings(staged_df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the most recently scraped row per id, breaking ties by highest price, capacity and room type."""
    return first_per_key(
        staged_df,
        ["id"],
        [
            F.expr(expr).desc()
            for expr in (_SCRAPED_ON, *COMPARED_COLUMNS, *tiebreakers)
        ],
    )


def current_listings(warehouse: Warehouse) -> KeyedTable:
    """Return the keyed table that stores the latest row for each listing."""
    return KeyedTable(warehouse, CURRENT_LISTINGS, ["id"])


def merge_scrape(target: KeyedTable, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest row per listing from a staged scrape and return each id's ``outcome``.

    Rows scraped earlier than the stored row are marked ``stale`` and skipped; undated rows count as the
    oldest. Only new or changed rows are written, so rerunning the same merge writes nothing.
    """
    hashed_df = staged_df.selectExpr("*", f"{tuple_digest(LISTING_COLUMNS)} AS digest")
    source_df = checkpoint_as_parquet(get_latest_listings(hashed_df, "digest"))
    stored_df = target.read_around(source_df).selectExpr(
        "id", "digest AS stored_digest", f"{_SCRAPED_ON} AS stored_on"
    )
    conditions = {
        "inserted": "stored_digest IS NULL",
        "stale": f"coalesce({_SCRAPED_ON} < stored_on, stored_on IS NOT NULL)",
        "replaced": "true",
    }
    outcomes = source_df.join(stored_df, "id", "left").selectExpr(
        "*", f"{first_matching_label(conditions.items())} AS outcome"
    )
    outcomes = outcomes.selectExpr(
        "id",
        "outcome",
        "outcome <> 'stale' AND NOT digest <=> stored_digest AS changes",
    )
    outcomes, change_count = checkpoint_with_metric(outcomes, "count_if(changes)")
    if change_count:
        target.write(
            lookup_join(
                source_df,
                checkpoint_with_size(outcomes.filter("changes").select("id")),
                ["id"],
            ),
            target.next_version(),
        )
    return outcomes.drop("changes")


def join_merge_outcomes(target: KeyedTable, outcomes: DataFrame) -> DataFrame:
    """Return each stored listing's compared columns with its merge outcome, defaulting to ``untouched``."""
    return (
        target.read()
        .join(outcomes, "id", "left")
        .selectExpr(
            "id",
            f"{_SCRAPED_ON} AS last_scraped",
            *COMPARED_COLUMNS,
            "coalesce(outcome, 'untouched') AS outcome",
        )
    )


def listings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one scrape into the current listings table, upsert the next, and return each id's outcome.

    The outcome is ``inserted``, ``replaced``, ``stale`` (the incoming row is older than the stored row)
    or ``untouched``.
    """
    target = current_listings(Warehouse(spark, output_dir))
    merge_scrape(target, staged_listings(spark, data_dir))
    return join_merge_outcomes(
        target, merge_scrape(target, staged_listings(spark, data_dir, RAW_EXPORT))
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that were added, removed, or changed in price, capacity or room type between scrapes.

    Each scrape is first deduplicated with ``get_latest_listings``. Each output row contains the
    ``change_type`` and the old and new values.
    """
    old_df, new_df = (
        get_latest_listings(
            staged_listings(spark, data_dir, table).select(
                "id", "last_scraped", *COMPARED_COLUMNS
            )
        ).select("id", struct(*COMPARED_COLUMNS).alias(side))
        for side, table in (("old", RAW_LISTINGS), ("new", RAW_EXPORT))
    )
    change_type = first_matching_label(
        [("added", "old IS NULL"), ("removed", "new IS NULL"), ("changed", "true")]
    )
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in COMPARED_COLUMNS
        for side in ("old", "new")
    )
    return (
        old_df.join(new_df, "id", "full")
        .filter("NOT old <=> new")
        .selectExpr("id", f"{change_type} AS change_type", *value_exprs)
    )


def deduplicate_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate host rows, which repeat per listing and may conflict, keeping the most frequent variant.

    All values come from a single variant and are never mixed across rows. Compare ``variants`` and
    ``agreeing_rows`` with ``staged_rows`` to see how much a host's rows conflict.
    """
    nulls_last_keys = ", ".join(
        f"{name} IS NULL, {name}" for name in HOST_VARIANT_COLUMNS
    )
    return (
        staged_hosts(spark, data_dir)
        .groupBy("host_id", *HOST_VARIANT_COLUMNS)
        .count()
        .groupBy("host_id")
        .agg(
            F.expr(f"min(struct(-count, {nulls_last_keys})) AS chosen"),
            F.expr("sum(count) AS staged_rows"),
            F.expr("count(*) AS variants"),
            F.expr("max(count) AS agreeing_rows"),
        )
        .selectExpr(
            "host_id",
            *(f"chosen.{name}" for name in HOST_VARIANT_COLUMNS),
            "staged_rows",
            "variants",
            "agreeing_rows",
        )
    )
