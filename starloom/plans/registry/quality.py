"""Data quality checks for the registration files and the transformations applied on load."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.functions.dates import format_date, parse_dotted_date, parse_iso_date
from starloom.functions.syntax import array_of, first_matching_label, literal, stack_of
from starloom.functions.text import (
    drop_zero_suffix,
    null_if_missing,
    replace_cell_value,
)
from starloom.operators.checkpoints import checkpoint, checkpoint_with_metric
from starloom.operators.checks import not_null_violations
from starloom.operators.columns import constant_rows, union_by_name, union_labelled
from starloom.operators.joins import with_group_aggregates
from starloom.operators.profiles import value_counts
from starloom.plans.registry.model import (
    CALENDAR,
    COLUMNS,
    DEPARTMENT,
    LINE,
    MEASUREMENTS,
    IN_CALENDAR_RANGE,
    OPERATION,
    YEARS,
    repair_cell,
)
from starloom.plans.registry.staging import (
    raw_registrations,
    registrations_to_load,
    staged_registrations,
    read_yearly_tables,
)

CODE_COLUMNS = ("reg_addr_koatuu", "oper_code", "dep_code", "make_year")
CODE_LOOKUPS = (OPERATION, DEPARTMENT)
REQUIRED_COLUMNS = ("person", "oper_code", "d_reg", "dep_code", "brand", "model")
CATEGORY_COLUMNS = (
    "person",
    "oper_name",
    "dep",
    "brand",
    "model",
    "color",
    "kind",
    "body",
    "purpose",
    "fuel",
)


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return the staged rows that have a null in a required column.

    Each row is identified by file and line, with its ``null_columns`` as a comma-separated list and their
    ``null_count``. Empty strings are not treated as null.
    """
    return not_null_violations(
        staged_registrations(spark, data_dir), required_columns, LINE
    )


def audit_targeted_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what would change if only codes and measurements were repaired, leaving free text untouched.

    Staging applies the same repair to every column, which also replaces commas in names with periods. This
    audit only strips the ``.0`` suffix from codes and normalizes the number format of measurements. Each
    changed cell is listed with its raw and repaired values.
    """
    repair_exprs = {
        name: drop_zero_suffix(replace_cell_value(name)) for name in CODE_COLUMNS
    }
    repair_exprs |= {name: repair_cell(name) for name in MEASUREMENTS}
    stack_rows = ((literal(name), name, expr) for name, expr in repair_exprs.items())
    return (
        raw_registrations(spark, data_dir)
        .selectExpr(
            *LINE, stack_of(stack_rows, ["column_name", "raw_value", "repaired_value"])
        )
        .filter("raw_value <> repaired_value")
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file and date format; ``ambiguous`` dates are those a month-first parser would misread.

    Raw dates are classified as ``iso``, ``dotted``, ``ambiguous``, ``missing`` or ``unreadable``, with the
    earliest and latest date per class. Date strings are grouped first, so each is parsed only once per file.
    """
    date_counts_df = (
        raw_registrations(spark, data_dir).groupBy("file_year", "d_reg").count()
    )
    parsed_df = date_counts_df.selectExpr(
        "*",
        f"{parse_iso_date('d_reg')} AS iso",
        f"{parse_dotted_date('d_reg')} AS dotted",
    )
    format_conditions = {
        "missing": f"{null_if_missing('d_reg')} IS NULL",
        "iso": "iso IS NOT NULL",
        "ambiguous": "day(dotted) <= 12 AND day(dotted) <> month(dotted)",
        "dotted": "dotted IS NOT NULL",
        "unreadable": "true",
    }
    return parsed_df.groupBy(
        "file_year",
        F.expr(f"{first_matching_label(format_conditions.items())} AS date_form"),
    ).agg(
        F.expr("sum(count) AS row_count"),
        F.expr(f"{format_date('min(coalesce(iso, dotted))')} AS first_day"),
        F.expr(f"{format_date('max(coalesce(iso, dotted))')} AS last_day"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per file: missing and distinct counts, lengths and the most frequent value.

    The statistics are exact and help to choose types and widths before a load. Missing values count only
    toward ``row_count`` and ``missing_cells``.
    """
    yearly_dfs = read_yearly_tables(spark, data_dir)
    group_keys = ["file_year", "column_name"]
    raw_counts_df = value_counts(
        registrations_to_load(spark, data_dir),
        COLUMNS,
        {"count": "count(*)"},
        by=["file_year"],
    )
    counts_df = raw_counts_df.withColumn("value", F.expr(null_if_missing("value")))
    # A zero-count sentinel row marks each column present in a file's schema, even if the file is empty.
    sentinels_df = constant_rows(
        spark,
        [*group_keys, "count"],
        (
            (year, name, 0)
            for year, df in yearly_dfs.items()
            for name in df.columns
            if name in COLUMNS
        ),
    )
    mode_expr = (
        "min(struct(-count AS rank, value, count)) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        union_by_name([counts_df, sentinels_df])
        .groupBy(*group_keys)
        .agg(
            F.expr("min(count) = 0 AS in_file"),
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS missing_cells"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(char_length(value)) AS min_length"),
            F.expr("max(char_length(value)) AS max_length"),
            F.expr(f"({mode_expr}).value AS top_value"),
            F.expr(f"({mode_expr}).count AS top_count"),
        )
        .filter("in_file")
        .drop("in_file")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's input row count with its rejected, date-filtered and fact row counts.

    Per ``file_year``, the rejected, undated, before-calendar, after-calendar and fact rows sum to
    ``input_rows``. ``late_rows`` counts late-arriving fact rows, dated before their file's year.
    """
    outcome_conditions = {
        "undated_rows": "d_reg IS NULL",
        "before_calendar": f"d_reg < DATE '{CALENDAR.first_day}'",
        "after_calendar": f"d_reg > DATE '{CALENDAR.last_day}'",
        "fact_rows": IN_CALENDAR_RANGE,
        "late_rows": f"{IN_CALENDAR_RANGE} AND year(d_reg) < file_year",
    }
    staged_counts_df = (
        staged_registrations(spark, data_dir)
        .groupBy("file_year")
        .agg(
            F.expr("count(*) AS staged"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in outcome_conditions.items()
            ),
        )
    )
    counts_by_year = {
        year: df.selectExpr("count(*) AS input_rows")
        for year, df in read_yearly_tables(spark, data_dir).items()
    }
    input_counts_df = union_labelled(counts_by_year, "file_year")
    return input_counts_df.join(staged_counts_df, "file_year", "left").selectExpr(
        "file_year",
        "input_rows",
        "input_rows - coalesce(staged, 0) AS rejected_rows",
        *(f"coalesce({name}, 0) AS {name}" for name in outcome_conditions),
    )


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operation and office codes that map to multiple names and so produce multiple dimension members.

    Each code-name pair includes its row count and date range, to help distinguish a rename from a
    typo. ``is_usual`` flags the code's most frequent name.
    """
    stack_rows = (
        (
            literal(dimension.name),
            f"string({dimension.columns[0]})",
            dimension.columns[1],
        )
        for dimension in CODE_LOOKUPS
    )
    pairs_df = checkpoint(
        staged_registrations(spark, data_dir)
        .selectExpr(stack_of(stack_rows, ["table_name", "code", "name"]), "d_reg")
        .filter("code IS NOT NULL AND name IS NOT NULL")
        .groupBy("table_name", "code", "name")
        .agg(
            count("*").alias("row_count"),
            F.min("d_reg").alias("first_day"),
            F.max("d_reg").alias("last_day"),
        )
    )
    code_aggregates = (
        F.expr("count(*) AS names"),
        F.expr("min(struct(-row_count, name)).name AS usual"),
    )
    return (
        with_group_aggregates(pairs_df, ["table_name", "code"], *code_aggregates)
        .filter("names > 1")
        .selectExpr(*pairs_df.columns, "name = usual AS is_usual")
    )


def category_drift(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Measure distribution drift in each categorical column between consecutive yearly files.

    ``distance`` is the total variation distance between the two files' value distributions. ``new_values``
    counts values that would become new dimension members, and ``gone_values`` those no longer used.
    """
    count_exprs = {f"in_{year}": f"count_if(file_year = {year})" for year in YEARS}
    counts_df, cell_counts = checkpoint_with_metric(
        value_counts(staged_registrations(spark, data_dir), columns, count_exprs).drop(
            "value"
        ),
        array_of(f"coalesce(sum({name}), 0)" for name in count_exprs),
    )
    row_counts = {
        year: cell_counts[index] // len(columns) if cell_counts else 0
        for index, year in enumerate(YEARS)
    }
    share_exprs = {year: f"try_divide(in_{year}, {row_counts[year]})" for year in YEARS}
    comparisons = (
        (
            year,
            f"in_{prev_year}",
            f"in_{year}",
            f"{share_exprs[year]} - {share_exprs[prev_year]}",
        )
        for prev_year, year in pairwise(YEARS)
    )
    zero_counts_df = constant_rows(
        spark, counts_df.columns, ((name, *(0 for _ in YEARS)) for name in columns)
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .selectExpr(
            "column_name",
            stack_of(comparisons, ["file_year", "earlier", "later", "shift"]),
        )
        .groupBy("file_year", "column_name")
        .agg(
            F.expr("count_if(earlier = 0 AND later > 0) AS new_values"),
            F.expr("count_if(earlier > 0 AND later = 0) AS gone_values"),
            F.expr("sum(abs(shift)) / 2 AS distance"),
        )
        .withColumn("distance", F.expr("IF(distance > 1, 1D, distance)"))
    )
