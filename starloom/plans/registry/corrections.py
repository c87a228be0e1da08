"""Corrections to a published star schema: reloading reissued years and merging vehicles duplicated by VIN typos."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from starloom.model import ID, ID_FIELD, Field, Table
from starloom.operators.checkpoints import checkpoint, checkpoint_with_size
from starloom.operators.columns import union_by_name, union_labelled
from starloom.operators.joins import lookup_join, with_group_aggregates
from starloom.plans.registry.loads import load_years
from starloom.plans.registry.model import CAR_INFO, STAGE_REGISTRATIONS, STAR, YEARS
from starloom.plans.registry.staging import registrations_to_load
from starloom.plans.registry.vehicles import find_mistyped_vins
from starloom.sinks.publishing import (
    extend_star,
    publish_deliveries,
    read_star,
    revise_star,
    get_incomplete_deliveries,
)
from starloom.sinks.warehouse import LOADED_MARKER, Warehouse

MERGED_VEHICLES = Table(
    "merged_vehicles", (ID_FIELD, Field("surviving_id", "bigint")), sparse=True
)


def publish_years(
    warehouse: Warehouse, staged_by_year: Mapping[int, DataFrame]
) -> None:
    """Overwrite the staging table and star schema with one batch per year, so each year can be reloaded."""
    for index, (year, df) in enumerate(staged_by_year.items()):
        (warehouse.write_batch if index else warehouse.replace)(
            STAGE_REGISTRATIONS, df, str(year)
        )
        warehouse.mark(STAGE_REGISTRATIONS, LOADED_MARKER, str(year))
    publish_deliveries(
        warehouse,
        STAR,
        {
            str(year): warehouse.read_batches(STAGE_REGISTRATIONS, [str(year)])
            for year in staged_by_year
        },
    )


def reload_year(
    warehouse: Warehouse, year: int, staged_df: DataFrame, revision: str
) -> bool:
    """Replace one year's staged and fact rows with a named revision. Return False if it was already loaded.

    All dimension members keep their ids, even if no longer referenced, and other years are unchanged.
    """
    batch, delivery = str(year), f"{year}-{revision}"
    if delivery in warehouse.marks(STAR.table, LOADED_MARKER):
        return False
    if batch not in warehouse.batches(
        STAR.table
    ) and delivery not in get_incomplete_deliveries(warehouse, STAR):
        raise ValueError(f"{year} was not loaded on its own, so it cannot be replaced")
    warehouse.write_batch(STAGE_REGISTRATIONS, staged_df, batch)
    return extend_star(
        warehouse,
        STAR,
        warehouse.read_batches(STAGE_REGISTRATIONS, [batch]),
        delivery,
        replaces=batch,
    )


def fact_by_year(warehouse: Warehouse) -> DataFrame:
    """Read a fact table that was loaded in yearly batches, adding each row's ``file_year``."""
    read_star(warehouse, STAR)
    batches = sorted(warehouse.batches(STAR.table))
    return union_labelled(
        {int(year): warehouse.read_batches(STAR.table, [year]) for year in batches},
        "file_year",
    )


def correct_vins(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Replace each ``vin`` in the stored vehicle dimension with its ``usual_vin``. Corrections are not transitive.

    Resulting duplicates are merged into the member with the smallest id, and fact rows are remapped to it.
    Other ids are unchanged, which leaves gaps. ``merged_vehicles`` lists the ids that this call removed.
    """
    tables = read_star(warehouse, STAR)
    vin_mapping = checkpoint_with_size(
        corrections.filter("usual_vin IS NOT NULL")
        .groupBy("vin")
        .agg(F.min("usual_vin").alias("usual"))
    )
    affected_vins = checkpoint_with_size(
        vin_mapping.rows.selectExpr("explode(array(vin, usual)) AS vin").distinct()
    )
    affected_vehicles = lookup_join(
        lookup_join(tables[CAR_INFO.table], affected_vins, ["vin"], "semi"),
        vin_mapping,
        ["vin"],
        "left",
    )
    affected_vehicles = checkpoint(
        affected_vehicles.withColumn("vin", coalesce("usual", "vin"))
    )
    merged = checkpoint(
        with_group_aggregates(
            affected_vehicles, CAR_INFO.columns, F.min(ID).alias("surviving_id")
        )
    )

    removed_ids = merged.filter(f"{ID} <> surviving_id").select(
        *MERGED_VEHICLES.columns
    )
    fact_df = lookup_join(
        tables[STAR.table],
        checkpoint_with_size(removed_ids.withColumnRenamed(ID, CAR_INFO.key)),
        [CAR_INFO.key],
        "left",
    )
    fact_df = fact_df.withColumn(CAR_INFO.key, coalesce("surviving_id", CAR_INFO.key))
    unaffected_vehicles = lookup_join(
        tables[CAR_INFO.table], affected_vins, ["vin"], "anti"
    )
    dimension_df = unaffected_vehicles.union(
        merged.filter(f"{ID} = surviving_id").select(*unaffected_vehicles.columns)
    )
    revise_star(warehouse, STAR, {CAR_INFO.table: dimension_df}, fact_df)
    warehouse.replace(MERGED_VEHICLES, removed_ids)


def merge_mistyped_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema, then correct its mistyped VINs and merge the resulting duplicate vehicles.

    Returns each remaining vehicle with its ``merged_members`` count (including itself) and ``fact_rows`` count.
    """
    warehouse = Warehouse(spark, output_dir)
    load_years(warehouse, registrations_to_load(spark, data_dir), YEARS)
    correct_vins(warehouse, find_mistyped_vins(warehouse.read(STAGE_REGISTRATIONS)))
    tables = read_star(warehouse, STAR)
    references = [
        tables[STAR.table].selectExpr(f"{CAR_INFO.key} AS {ID}", "true AS fact_row"),
        warehouse.read(MERGED_VEHICLES).selectExpr(
            f"surviving_id AS {ID}", "true AS absorbed"
        ),
    ]
    counts = (
        union_by_name(references)
        .groupBy(ID)
        .agg(count("absorbed"), count("fact_row"))
        .toDF(ID, "absorbed", "uses")
    )
    metric_exprs = (
        "coalesce(absorbed, 0) + 1 AS merged_members",
        "coalesce(uses, 0) AS fact_rows",
    )
    return (
        tables[CAR_INFO.table]
        .join(counts, ID, "left")
        .selectExpr(*CAR_INFO.table.columns, *metric_exprs)
    )
