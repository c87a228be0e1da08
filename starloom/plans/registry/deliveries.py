"""Ingestion of registrations delivered as ZIP archives."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.dates import month_start
from starloom.functions.hashes import tuple_hash
from starloom.functions.text import archive_member_name
from starloom.model import Field, Table
from starloom.operators.checkpoints import checkpoint
from starloom.operators.joins import find_new_rows, with_group_aggregates
from starloom.operators.staging import MALFORMED
from starloom.plans.registry.model import (
    COLUMNS,
    CSV,
    RECORD,
    RECORD_FIELDS,
    RULES,
    STAGE_REGISTRATIONS,
)
from starloom.plans.registry.staging import stage_registrations, round_trial_row_limit
from starloom.session import run_concurrently
from starloom.sinks.warehouse import Warehouse
from starloom.sources.archives import OK, extract_archive_blocks
from starloom.sources.csv_text import CsvScan, split_records
from starloom.sources.tables import read_table

ARCHIVES = "registry_archives"

STAGED_DELIVERIES = RULES.table("stage_deliveries", RECORD_FIELDS)
REJECTED_RECORDS = RULES.quarantine("rejected_records", RECORD_FIELDS)
MALFORMED_RECORDS = Table(
    "malformed_records", (*RECORD_FIELDS, Field(MALFORMED)), sparse=True
)
UNUSABLE_ARCHIVES = Table(
    "unusable_archives", (Field("url"), Field("status")), sparse=True
)


def scan_archives(archives_df: DataFrame, record_limit: int | None = None) -> CsvScan:
    """Extract and parse archives from ``url`` and ``content`` columns. Expects uppercase CSV headers."""
    blocks_df = extract_archive_blocks(archives_df, CSV, record_limit=record_limit)
    return CsvScan(blocks_df, {column.upper(): column for column in COLUMNS}, CSV)


def _filter_unusable_archives(scan: CsvScan) -> DataFrame:
    return scan.files.filter(col("status") != OK)


def build_delivery_tables(
    archives_df: DataFrame, row_limit: int | None = None
) -> dict[Table, DataFrame]:
    """Split archives into staged records, rejected records and unusable archives.

    Set ``row_limit`` for a trial load of only the first records of each archive.
    """
    limit = None if row_limit is None else round_trial_row_limit(row_limit)
    scan = scan_archives(archives_df, limit)
    records_df = (
        scan.records
        if limit is None
        else scan.records.filter(col("record_no") <= limit)
    )
    return {
        STAGED_DELIVERIES: RULES.accepted(records_df, RECORD),
        REJECTED_RECORDS: RULES.rejected(records_df, RECORD),
        UNUSABLE_ARCHIVES: _filter_unusable_archives(scan),
    }


def zip_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the raw records of all archives, reporting unusable archives and malformed records.

    Each record has its archive's ``url``, its ``record_no`` in the file and the 20 columns as strings. A
    record with more fields than its header is quarantined, leaving a gap in ``record_no``.
    """
    scan = scan_archives(read_table(spark, data_dir, ARCHIVES))
    Warehouse(spark, output_dir).replace_all(
        {
            UNUSABLE_ARCHIVES: _filter_unusable_archives(scan),
            MALFORMED_RECORDS: scan.malformed,
        }
    )
    return scan.sound().drop("status")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archive before loading: its member name, status, header and record counts.

    ``status`` is ``ok``, ``damaged`` or ``no_member``. Metrics are null for unusable archives.
    ``short_records`` and ``long_records`` count records with fewer or more fields than the header.
    """
    records_df = split_records(
        extract_archive_blocks(read_table(spark, data_dir, ARCHIVES), CSV), CSV
    )
    metrics = {
        "header_columns": "max(size(names))",
        "has_vin": "max(array_contains(names, 'VIN'))",
        "records": "count(record_no)",
        "short_records": "count(record_no) FILTER (WHERE size(cells) < size(names))",
        "long_records": "count(record_no) FILTER (WHERE size(cells) > size(names))",
    }
    return records_df.groupBy(
        "url", F.expr(f"{archive_member_name('url')} AS member_name"), "status"
    ).agg(
        *(
            F.expr(f"IF(status = '{OK}', {expr}, NULL) AS {name}")
            for name, expr in metrics.items()
        )
    )


def resent_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that duplicate the records of one fetched earlier and would be double-counted on load.

    Each archive is fingerprinted by summing its record hashes, which ignores record and column order and
    avoids pairwise comparisons. ``first_url`` is the earliest archive with the same fingerprint.
    """
    archives_df = read_table(spark, data_dir, ARCHIVES)
    fingerprint_exprs = {
        "records": "count(*)",
        **{
            f"hashes_{seed}": f"sum(CAST({tuple_hash(COLUMNS, seed)} AS decimal(38)))"
            for seed in (1, 2)
        },
    }
    fingerprints_df = checkpoint(
        scan_archives(archives_df)
        .sound()
        .groupBy("url")
        .agg(*(F.expr(expr).alias(name) for name, expr in fingerprint_exprs.items()))
        .join(archives_df.select("url", "fetched_at"), "url")
    )
    return (
        with_group_aggregates(
            fingerprints_df,
            list(fingerprint_exprs),
            F.expr("min(struct(fetched_at, url)).url AS first_url"),
        )
        .filter("url <> first_url")
        .select("url", "first_url", "records")
    )


def insert_new_registrations(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Deduplicate registrations and insert those not yet in the staging table, matching on all 20 columns.

    These rows don't come from a yearly file, so ``file_year`` and ``line_no`` are null. The insert is
    idempotent: a retry skips any rows already written by an interrupted run.
    """
    incoming_df = checkpoint(staged_df.select(*COLUMNS).distinct())
    warehouse.write_batch(
        STAGE_REGISTRATIONS,
        find_new_rows(incoming_df, warehouse.read(STAGE_REGISTRATIONS), COLUMNS),
        f"late-{uuid.uuid4().hex}",
    )


def merge_late_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the yearly files, merge in late-arriving archives, and count the rows added per month."""
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        [
            lambda: stage_registrations(spark, data_dir, warehouse.root),
            lambda: warehouse.replace_all(
                build_delivery_tables(read_table(spark, data_dir, ARCHIVES))
            ),
        ],
    )
    insert_new_registrations(warehouse, warehouse.read(STAGED_DELIVERIES))
    return count_monthly_additions(warehouse)


def count_monthly_additions(warehouse: Warehouse) -> DataFrame:
    """Count staged rows per month, split into rows from yearly files and late-arriving rows."""
    return (
        warehouse.read(STAGE_REGISTRATIONS)
        .groupBy(F.expr(f"{month_start('d_reg')} AS month_start"))
        .agg(
            F.expr("count(file_year) AS rows_before"),
            F.expr("count_if(file_year IS NULL) AS rows_added"),
            F.expr("count(*) AS rows_after"),
        )
    )
