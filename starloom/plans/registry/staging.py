"""Reading and staging the yearly registration files."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.model import Field, Table
from starloom.operators.checkpoints import checkpoint_as_parquet
from starloom.operators.columns import union_labelled
from starloom.operators.ordered import first_rows
from starloom.plans.registry.model import (
    LINE,
    LINE_FIELDS,
    RAW_SCHEMA,
    REJECTED_ROWS,
    RULES,
    STAGE_REGISTRATIONS,
    YEARS,
)
from starloom.session import map_concurrently
from starloom.sinks.warehouse import LOADED_MARKER, Warehouse
from starloom.sources.tables import read_table, read_tables, repartition_scan

REJECTED_CELLS = Table(
    "rejected_cells",
    (*LINE_FIELDS, Field("column_name"), Field("reason"), Field("raw_value")),
    sparse=True,
)

_TRIAL_ROW_MULTIPLE = 10


def get_yearly_table_name(year: int) -> str:
    """Return the name of a year's raw table."""
    return f"registrations_{year}"


def read_yearly_tables(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> dict[int, DataFrame]:
    """Read each year's raw table with its own schema, keyed by year."""
    return map_concurrently(
        spark,
        lambda year: read_table(spark, data_dir, get_yearly_table_name(year)),
        years,
    )


def raw_registrations(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Read the raw yearly tables into one DataFrame with ``file_year``, filling missing columns with nulls."""
    return read_tables(
        spark,
        data_dir,
        {year: get_yearly_table_name(year) for year in years},
        RAW_SCHEMA,
        "file_year",
    )


def registrations_to_load(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Read ``raw_registrations`` for jobs that process every cell, repartitioning if the session enables it."""
    return repartition_scan(raw_registrations(spark, data_dir, years), "line_no")


def staged_registrations(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return the rows that ``stage_registrations`` would write, cleaned on the fly for single-pass jobs."""
    return RULES.accepted(raw_registrations(spark, data_dir, years), LINE)


def stored_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the 20 staged columns and checkpoint them as Parquet for jobs that read them several times."""
    return checkpoint_as_parquet(RULES.accepted(registrations_to_load(spark, data_dir)))


def build_staging_tables(raw_df: DataFrame) -> dict[Table, DataFrame]:
    """Split raw yearly rows into the staging and quarantine tables.

    Each output scans the input separately, to avoid materializing all rows just to split them.
    """
    return {
        STAGE_REGISTRATIONS: RULES.accepted(raw_df, LINE),
        REJECTED_ROWS: RULES.rejected(raw_df, LINE),
    }


def stage_years(
    warehouse: Warehouse, raw_df: DataFrame, years: Collection[int], afresh: bool
) -> None:
    """Stage raw rows as one batch named after ``years``. If ``afresh`` is set, drop all other batches."""
    batch = "-".join(map(str, years))
    write = warehouse.replace_all if afresh else warehouse.write_batches
    write(build_staging_tables(raw_df), batch)
    warehouse.mark(STAGE_REGISTRATIONS, LOADED_MARKER, batch)


def get_staged_years(warehouse: Warehouse) -> dict[int, str]:
    """Map each fully staged year to the batch that contains it."""
    return {
        int(year): batch
        for batch in warehouse.marks(STAGE_REGISTRATIONS, LOADED_MARKER)
        for year in batch.split("-")
    }


def read_years(warehouse: Warehouse, years: Collection[int]) -> DataFrame:
    """Read the given years from the staging table. Each year must be fully staged."""
    batch_by_year = get_staged_years(warehouse)
    return warehouse.read_batches(
        STAGE_REGISTRATIONS, {batch_by_year[year] for year in years}
    ).filter(col("file_year").isin(*years))


def stage_registrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Overwrite the staging table with the cleaned and typed yearly files, quarantining invalid rows.

    Values are cleaned by ``repair_cell`` and cast to the types in ``FIELDS``. Duplicates and rows with a
    missing or out-of-range date are kept, and ``file_year`` and ``line_no`` trace each row to its source.
    Returns the stored table.
    """
    warehouse = Warehouse(spark, output_dir)
    stage_years(
        warehouse, registrations_to_load(spark, data_dir, years), years, afresh=True
    )
    return warehouse.read(STAGE_REGISTRATIONS)


def registry_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every cell that fails staging validation, so the data provider can correct it.

    Each cell is identified by file, line and ``column_name``, and includes its ``raw_value`` and a
    ``reason``: ``bad_date``, ``bad_number`` or ``too_long``.
    """
    rejected_df = RULES.rejected(raw_registrations(spark, data_dir), LINE)
    return Warehouse(spark, output_dir).store(
        REJECTED_CELLS, rejected_df.selectExpr(*LINE, "inline(faults)")
    )


def round_trial_row_limit(row_limit: int) -> int:
    """Round a trial load's per-file row limit down to a multiple of 10."""
    if row_limit < _TRIAL_ROW_MULTIPLE:
        raise ValueError(f"A row limit must be at least {_TRIAL_ROW_MULTIPLE}")
    return row_limit // _TRIAL_ROW_MULTIPLE * _TRIAL_ROW_MULTIPLE


def head_per_file(
    spark: SparkSession, data_dir: str, row_limits: Sequence[int] = (4755, 2_000_000)
) -> DataFrame:
    """Run one trial load per ``row_limit``, staging only the first rows of each yearly file.

    Limits are rounded down to a multiple of 10 and applied before cleaning, so rejected rows count toward them.
    """
    rounded_limits = {limit: round_trial_row_limit(limit) for limit in row_limits}
    yearly_dfs = read_yearly_tables(spark, data_dir)

    def take_first_rows(limit: int) -> DataFrame:
        limited_dfs = map_concurrently(
            spark,
            lambda year: first_rows(yearly_dfs[year], "line_no", rounded_limits[limit]),
            yearly_dfs,
        )
        return union_labelled(limited_dfs, "file_year")

    return RULES.accepted(
        union_labelled(
            map_concurrently(spark, take_first_rows, row_limits), "row_limit"
        ),
        ["row_limit", *LINE],
    )
