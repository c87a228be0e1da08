"""Exact registration reports. Each pre-aggregates rows to counts before applying any window function."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import constant_rows, union_by_name
from starloom.operators.grouping import apply_per_key
from starloom.operators.joins import with_group_aggregates
from starloom.operators.ordered import values_at_ranks
from starloom.plans.registry.model import (
    FIRST_REPORTED_DAY,
    HAS_FULL_VIN,
    HAS_REGION,
    LAST_REPORTED_DAY,
    IN_CALENDAR_RANGE,
    REGION,
)
from starloom.plans.registry.staging import staged_registrations


def _read_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    staged_df = staged_registrations(spark, data_dir)
    return staged_df.filter(IN_CALENDAR_RANGE).selectExpr(
        "*", "year(d_reg) AS year", "month(d_reg) AS month"
    )


def registrations_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations and distinct vehicles by year, month and kind, with subtotals and a grand total.

    ``depth`` is the row's number of grouping columns, which distinguishes a subtotal from a null kind.
    Only full-length VINs count toward ``vehicles``.
    """
    levels = ["year", "month", "kind"]
    rollup_keys = [
        expr(f"IF(depth > {index}, {name}, NULL) AS {name}")
        for index, name in enumerate(levels)
    ]

    def roll_up_by_vehicle(df: DataFrame) -> DataFrame:
        # With ``rollup``, Spark would lose track of the partitioning by VIN and shuffle every rollup level.
        return (
            df.selectExpr("*", f"explode(sequence(0, {len(levels)})) AS depth")
            .groupBy("vin", "depth", *rollup_keys)
            .agg(count("*").alias("registrations"))
            .selectExpr(
                "depth", *levels, "registrations", "bigint(vin IS NOT NULL) AS vehicles"
            )
        )

    registrations_df = _read_fact_rows(spark, data_dir).selectExpr(
        *levels, f"IF({HAS_FULL_VIN}, vin, NULL) AS vin"
    )
    totals_df = apply_per_key(
        registrations_df, ["vin"], roll_up_by_vehicle, fan_out=len(levels) + 1
    )
    zero_grand_total_df = constant_rows(
        spark, ["depth", "registrations", "vehicles"], [(0, 0, 0)]
    )
    return (
        union_by_name([totals_df, zero_grand_total_df])
        .groupBy("depth", *levels)
        .agg(
            F.sum("registrations").alias("registrations"),
            F.sum("vehicles").alias("vehicles"),
        )
    )


def top_models_per_region(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Rank the ``top_n`` most registered models per region and year, with their share of registrations.

    Rows without a make, model or region are excluded. ``place`` is the rank, with ties broken by make and
    model name.
    """
    group_keys = ["year", "region"]
    counts_df = checkpoint(
        _read_fact_rows(spark, data_dir)
        .filter(f"{HAS_REGION} AND brand <> '' AND model <> ''")
        .groupBy("year", expr(f"{REGION} AS region"), "brand", "model")
        .agg(count("*").alias("registrations"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("registrations"), "brand", "model"
    )
    top_models_df = counts_df.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    totals_df = counts_df.groupBy(*group_keys).agg(
        F.sum("registrations").alias("total")
    )
    return top_models_df.join(totals_df, group_keys).selectExpr(
        *group_keys,
        "place",
        "brand",
        "model",
        "registrations",
        "registrations / total AS share",
    )


def fuel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel type's share of monthly registrations and its year-over-year growth.

    ``growth`` is a ratio, and is null if the fuel type had no registrations in the same month of the prior
    year. Rows with a missing fuel type are reported too.
    """
    counts_df = checkpoint(
        _read_fact_rows(spark, data_dir)
        .groupBy("year", "month", "fuel")
        .agg(count("*").alias("registrations"))
    )
    prev_year_window = (
        Window.partitionBy("fuel", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        with_group_aggregates(
            counts_df, ["year", "month"], F.sum("registrations").alias("total")
        )
        .withColumn(
            "year_before",
            coalesce(F.sum("registrations").over(prev_year_window), lit(0)),
        )
        .selectExpr(
            *counts_df.columns,
            "registrations / total AS share",
            "year_before",
            "try_divide(registrations, year_before) AS growth",
        )
    )


def office_daily_load(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORTED_DAY,
    last_day: date = LAST_REPORTED_DAY,
) -> DataFrame:
    """Build a gap-filled daily time series per office, with a rolling seven-day sum and a running total.

    Every office active in the period gets one row per day, with 0 for days without registrations, so the
    series can be plotted directly.
    """
    period_start = lit(first_day)
    period_end = lit(last_day)
    office_window = Window.partitionBy("dep_code").orderBy("d_reg")
    # Each active day fills the gap until the next one; an office's first also fills back to the period start.
    fill_start = when(
        lag("d_reg").over(office_window).isNull(), period_start
    ).otherwise(col("d_reg"))
    fill_end = coalesce(date_sub(lead("d_reg").over(office_window), 1), period_end)
    daily_df = (
        staged_registrations(spark, data_dir)
        .filter(
            col("d_reg").between(period_start, period_end) & col("dep_code").isNotNull()
        )
        .groupBy("dep_code", "d_reg")
        .count()
        .withColumns({"start": fill_start, "end": fill_end})
        .selectExpr(
            "*",
            "explode(sequence(datediff(start, d_reg), datediff(end, d_reg))) AS shift",
        )
        .selectExpr(
            "dep_code",
            "date_add(d_reg, shift) AS d_reg",
            "IF(shift = 0, count, 0) AS registrations",
        )
    )
    registrations_sum = F.sum("registrations")
    return daily_df.withColumns(
        {
            "last_7_days": registrations_sum.over(
                office_window.rowsBetween(-6, Window.currentRow)
            ),
            "running_total": registrations_sum.over(
                office_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )


def vehicle_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of vehicle age at registration, by year, kind and owner category.

    Uses the nearest-rank method, without interpolation. Null and negative ages are excluded.
    """
    group_keys = ["year", "kind", "person"]
    age_counts_df = (
        _read_fact_rows(spark, data_dir)
        .selectExpr(*group_keys, "bigint(year) - make_year AS age")
        .filter("age >= 0")
        .groupBy(*group_keys, "age")
        .count()
    )
    rank_exprs = {
        f"age_p{percentile}": f"(total * {percentile} + 99) div 100"
        for percentile in (25, 50, 90)
    }
    return values_at_ranks(
        age_counts_df,
        group_keys,
        "age",
        rank_exprs,
        F.sum("count").alias("registrations"),
    )
