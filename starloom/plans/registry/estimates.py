"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, hll_sketch_agg, percentile_approx, year

from starloom.model import Field, Table
from starloom.operators.profiles import distinct_estimates, frequent_values
from starloom.plans.registry.model import (
    HAS_FULL_VIN,
    MEASUREMENTS,
    IN_CALENDAR_RANGE,
    STAR,
)
from starloom.plans.registry.staging import staged_registrations
from starloom.sinks.warehouse import Warehouse

VEHICLE_SKETCHES = Table(
    "vehicle_sketches",
    (
        Field("dep_code", "int"),
        Field("year", "int"),
        Field("registrations", "bigint"),
        Field("vehicles", "binary"),
    ),
)
LOOKUP_COLUMNS = ("dep_code", "reg_addr_koatuu", "model", "vin", "n_reg_new")

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality in one scan, before the star schema is built.

    Compare ``estimated_members`` with the exact ``staged_rows`` to see which dimensions will be too large
    to broadcast.
    """
    columns_by_dimension = {
        dimension.name: dimension.columns for dimension in STAR.lookups
    }
    estimates_df = distinct_estimates(
        staged_registrations(spark, data_dir), columns_by_dimension, _HLL_LG_CONFIG_K
    )
    return estimates_df.toDF("table_name", "staged_rows", "estimated_members")


def merge_vehicle_sketches(sketches_df: DataFrame) -> DataFrame:
    """Sum registrations and merge HLL sketches to estimate distinct vehicles over a cube of office and year."""
    return (
        sketches_df.cube("dep_code", "year")
        .agg(
            expr(
                "array('office_year', 'office', 'year', 'all')[int(grouping_id())] AS scope"
            ),
            expr("sum(registrations) AS registrations"),
            expr("hll_sketch_estimate(hll_union_agg(vehicles)) AS estimated_vehicles"),
        )
        .select("scope", "dep_code", "year", "registrations", "estimated_vehicles")
    )


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store an HLL sketch of VINs per office and year, and derive higher-level estimates from the sketches.

    ``scope`` is the row's aggregation level. Merging sketches counts each vehicle once across offices
    and years, without rescanning the source rows.
    """
    sketches_df = (
        staged_registrations(spark, data_dir)
        .filter(f"dep_code IS NOT NULL AND {HAS_FULL_VIN} AND {IN_CALENDAR_RANGE}")
        .groupBy("dep_code", year("d_reg").alias("year"))
        .agg(
            count("*").alias("registrations"),
            hll_sketch_agg("vin", _HLL_LG_CONFIG_K).alias("vehicles"),
        )
    )
    return merge_vehicle_sketches(
        Warehouse(spark, output_dir).store(VEHICLE_SKETCHES, sketches_df)
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engine capacity and weight quantiles per vehicle kind, for setting outlier thresholds.

    ``p05``, ``p50`` and ``p95`` are observed values, and ``value_count`` is exact.
    """
    return (
        staged_registrations(spark, data_dir)
        .unpivot("kind", MEASUREMENTS, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("kind", "column_name")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "kind",
            "column_name",
            "value_count",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = LOOKUP_COLUMNS,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find heavy hitters in the lookup columns, such as high-volume offices and placeholder identifiers.

    A value, including null, is reported if it occurs in roughly ``min_share`` or more of the ``staged_rows``.
    """
    heavy_hitters_df = frequent_values(
        staged_registrations(spark, data_dir), columns, min_share
    )
    return heavy_hitters_df.toDF(
        "column_name", "key_value", "estimated_rows", "staged_rows"
    )
