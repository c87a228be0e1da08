"""Staging for hosts, listings and the availability calendar."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.model import Field, Table, names
from starloom.operators.columns import union_labelled, drop_rows_with_value
from starloom.operators.staging import StagingRules
from starloom.plans.rentals import model
from starloom.session import run_concurrently, map_concurrently
from starloom.sinks.catalog import Namespace
from starloom.sinks.warehouse import Warehouse
from starloom.sources.tables import read_table

REJECTED_CELLS = Table(
    "rejected_rental_cells",
    (
        Field("table_name"),
        Field("source_id", "bigint"),
        Field("column_name"),
        Field("raw_value"),
    ),
    sparse=True,
)
LANDING_TABLE = "landing"

_PROFILE_EXCLUDED_COLUMNS = (
    "host_url",
    "host_thumbnail_url",
    "host_picture_url",
    "host_acceptance_rate",
)


def unavailable_nights(calendar: DataFrame) -> DataFrame:
    """Return calendar rows not marked available, including those with an invalid or null flag."""
    return drop_rows_with_value(calendar, "available", "t")


@dataclass(frozen=True, eq=False)
class Feed:
    """An input feed (hosts, listings or calendar) with its raw table, staging rules and staging table."""

    kind: str
    raw_table: str
    rules: StagingRules
    stage: Table

    @property
    def source_id(self) -> str:
        """The name of the column that identifies a source row in reports."""
        return self.stage.columns[0]

    def staged(
        self, raw_df: DataFrame, lineage_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the cleaned and typed rows. For the calendar feed, keep only unavailable nights."""
        valid_df = self.rules.accepted(raw_df, lineage_columns)
        return (
            unavailable_nights(valid_df).drop("available")
            if "available" in valid_df.columns
            else valid_df
        )

    def tables(self, lineage_fields: Sequence[Field] = ()) -> tuple[Table, Table]:
        """Return the staging and quarantine table definitions, each starting with ``lineage_fields``."""
        staging_table = Table(self.stage.name, (*lineage_fields, *self.stage.fields))
        return staging_table, self.rules.quarantine(
            f"rejected_{self.kind}", lineage_fields
        )

    def store(
        self,
        warehouse: Warehouse,
        raw_df: DataFrame,
        lineage_fields: Sequence[Field] = (),
    ) -> DataFrame:
        """Overwrite the staging and quarantine tables and return the stored staging rows."""
        staging_table, quarantine_table = self.tables(lineage_fields)
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.replace(
                    staging_table, self.staged(raw_df, names(lineage_fields))
                ),
                lambda: warehouse.replace(
                    quarantine_table, self.rules.rejected(raw_df, names(lineage_fields))
                ),
            ],
        )
        return warehouse.read(staging_table)


HOSTS_FEED = Feed("hosts", model.RAW_HOSTS, model.HOST_RULES, model.STAGE_HOSTS)
LISTINGS_FEED = Feed(
    "listings", model.RAW_LISTINGS, model.LISTING_RULES, model.STAGE_LISTINGS
)
CALENDAR_FEED = Feed(
    "calendar", model.RAW_CALENDAR, model.CALENDAR_RULES, model.STAGE_CALENDAR
)


def store_feeds(
    warehouse: Warehouse, raw_dfs: Mapping[Feed, DataFrame]
) -> dict[Table, DataFrame]:
    """Run ``Feed.store`` concurrently for each feed and return the stored rows by staging table."""
    stored_dfs = map_concurrently(
        warehouse.spark, lambda feed: feed.store(warehouse, raw_dfs[feed]), raw_dfs
    )
    return {feed.stage: df for feed, df in stored_dfs.items()}


def staged_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same cleaned rows as ``stage_hosts`` without writing them."""
    return HOSTS_FEED.staged(read_table(spark, data_dir, model.RAW_HOSTS))


def staged_listings(
    spark: SparkSession, data_dir: str, raw_table: str = model.RAW_LISTINGS
) -> DataFrame:
    """Clean the scrape in ``raw_table`` as ``stage_listings`` does, without writing the result."""
    return LISTINGS_FEED.staged(read_table(spark, data_dir, raw_table))


def stage_hosts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage hosts with numeric rates and counts and 0/1 flags, quarantining rows that fail to parse.

    Hosts keep one row per listing, and string lengths are not enforced. Returns the stored table.
    """
    return HOSTS_FEED.store(
        Warehouse(spark, output_dir), read_table(spark, data_dir, model.RAW_HOSTS)
    )


def stage_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage listings with numeric amounts, sizes and coordinates, quarantining rows that fail to parse."""
    return LISTINGS_FEED.store(
        Warehouse(spark, output_dir), read_table(spark, data_dir, model.RAW_LISTINGS)
    )


def stage_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the nights that are not marked available.

    Keeps only ``listing_id`` and the unparsed ``date``, without deduplicating. Returns the stored table.
    """
    return CALENDAR_FEED.store(
        Warehouse(spark, output_dir), read_table(spark, data_dir, model.RAW_CALENDAR)
    )


def rentals_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every host and listing value that fails conversion in staging, so the export can be corrected.

    Each row contains the raw table name, ``source_id``, ``column_name`` and ``raw_value``. Only numeric
    columns can fail here; string lengths are validated when dimensions are built.
    """
    rejected_cells = {
        feed.raw_table: feed.rules.rejected(
            read_table(spark, data_dir, feed.raw_table)
        ).selectExpr(f"bigint({feed.source_id}) AS source_id", "inline(faults)")
        for feed in (HOSTS_FEED, LISTINGS_FEED)
    }
    return Warehouse(spark, output_dir).store(
        REJECTED_CELLS, union_labelled(rejected_cells, "table_name")
    )


def host_profile(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Stage hosts in a catalog table and select the fourteen profile columns with SQL.

    Returns every staged row, excluding the three URL columns and the acceptance rate.
    """
    namespace = Namespace(spark, database)
    namespace.overwrite(model.STAGE_HOSTS.name, staged_hosts(spark, data_dir))
    select_list = ", ".join(
        name for name in model.HOST_COLUMNS if name not in _PROFILE_EXCLUDED_COLUMNS
    )
    return namespace.query(
        f"SELECT {select_list} FROM {{hosts}}", hosts=model.STAGE_HOSTS.name
    )


def replace_landing_table(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    raw_tables: Sequence[str] = (model.RAW_EXPORT, model.RAW_HOSTS),
) -> DataFrame:
    """Load each raw table into the catalog's landing table in turn, overwriting its data and schema."""
    namespace = Namespace(spark, database)
    for raw_table in raw_tables:
        namespace.overwrite(LANDING_TABLE, read_table(spark, data_dir, raw_table))
    return namespace.read(LANDING_TABLE)
