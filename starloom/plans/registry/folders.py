"""Incremental, exactly-once loading of a folder of plain CSV files into the star schema."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.hashes import tuple_hash
from starloom.functions.numbers import parse_integer
from starloom.functions.syntax import literal
from starloom.model import Field, names
from starloom.operators.columns import (
    add_missing_columns,
    union_by_name,
    with_lower_case_names,
)
from starloom.operators.staging import MALFORMED
from starloom.plans.registry.model import COLUMNS, CSV, RULES, STAR
from starloom.plans.registry.staging import round_trial_row_limit
from starloom.session import map_concurrently
from starloom.sinks.publishing import (
    extend_star,
    publish_deliveries,
    get_incomplete_deliveries,
    was_published,
)
from starloom.sinks.warehouse import LOADED_MARKER, Warehouse
from starloom.sources.csv_files import read_csv, read_regular_csv, list_source_names
from starloom.storage import get_metadata_fingerprint

FILE_RECORD_FIELDS = (Field("file_name"), Field("record_no", "bigint"))
STAGED_FILES = RULES.table("stage_files", FILE_RECORD_FIELDS)
REJECTED_FILE_RECORDS = RULES.quarantine("rejected_file_records", FILE_RECORD_FIELDS)

_STAGED, _STAMPS = "staged", "stamps"


class FileChangedError(ValueError):
    """Raised when a file's records differ from those previously loaded from it."""


@dataclass(frozen=True)
class _FileVersion:
    """One version of a file: the file's ``batch``, the version's ``number`` and a checksum of its records."""

    batch: str
    number: int
    checksum: str

    @property
    def delivery(self) -> str:
        return f"{self.batch}-{self.number}" if self.number else self.batch


def load_folder(
    warehouse: Warehouse,
    folder: str,
    row_limit: int | None = None,
    replace_changed: bool = False,
) -> None:
    """Stage new semicolon-separated files, each using its own header, and load them into the star schema.

    Files are identified by name, and existing surrogate keys are preserved. ``row_limit``, rounded down to a
    multiple of 10, loads only the first records of each file. If a loaded file's records have changed, even just
    due to a different limit, ``FileChangedError`` is raised unless ``replace_changed`` allows its staged and fact
    rows to be replaced. Loaded files are reread only if their size, modification time or row limit differs. An
    interrupted load resumes on the next run.
    """
    spark = warehouse.spark
    limit = None if row_limit is None else round_trial_row_limit(row_limit)
    file_names = list_source_names(spark, folder)
    if overlapping_years := {
        _extract_year(name) for name in file_names
    } & warehouse.marks(STAR.table, LOADED_MARKER):
        raise FileChangedError(
            f"The star holds {sorted(overlapping_years)} as whole years, which these files could double"
        )
    versions = map_concurrently(
        spark,
        lambda name: _stage_file(warehouse, folder, name, limit, replace_changed),
        file_names,
    ).values()

    def read_staged(version: _FileVersion) -> DataFrame:
        return warehouse.read_batches(STAGED_FILES, [version.batch])

    if not was_published(warehouse, STAR):
        batches = {version.batch: read_staged(version) for version in versions}
        publish_deliveries(
            warehouse, STAR, batches, (version.delivery for version in versions)
        )
    loaded = warehouse.marks(STAR.table, LOADED_MARKER)
    incomplete = get_incomplete_deliveries(warehouse, STAR)
    for version in sorted(
        versions, key=lambda version: not {version.batch, version.delivery} & incomplete
    ):
        if version.batch not in loaded:
            extend_star(warehouse, STAR, read_staged(version), version.batch)
        if version.number and version.delivery not in loaded:
            extend_star(
                warehouse,
                STAR,
                read_staged(version),
                version.delivery,
                replaces=version.batch,
            )


def _stage_file(
    warehouse: Warehouse,
    folder: str,
    file_name: str,
    limit: int | None,
    replace_changed: bool,
) -> _FileVersion:
    """Stage the file's current records if needed and return its version."""
    spark = warehouse.spark
    path = f"{folder}/{file_name}"
    batch = f"file_{hashlib.sha256(file_name.encode()).hexdigest()[:16]}"
    markers = (
        marker.split("-", 2) for marker in warehouse.marks(STAGED_FILES, _STAGED)
    )
    versions = (
        _FileVersion(batch, int(number), checksum)
        for marker_batch, number, checksum in markers
        if marker_batch == batch
    )
    version = max(versions, key=lambda version: version.number, default=None)
    fingerprint = f"{get_metadata_fingerprint(spark, path)}-{limit}"
    if version and f"{version.delivery}-{fingerprint}" in warehouse.marks(
        STAGED_FILES, _STAMPS
    ):
        return version

    raw_df = add_missing_columns(
        with_lower_case_names(read_csv(spark, path, CSV, row_limit=limit)),
        map(Field, COLUMNS),
    )
    checksum = raw_df.selectExpr(
        f"hex(coalesce(bit_xor({tuple_hash(['record_no', *COLUMNS, MALFORMED])}), 0))"
    ).first()[0]
    if version and version.checksum != checksum and not replace_changed:
        raise FileChangedError(
            f"{file_name} has changed since it was loaded, or was loaded under another row limit"
        )
    if not version or version.checksum != checksum:
        version = _FileVersion(batch, version.number + 1 if version else 0, checksum)
    # Record the version before writing rows and the fingerprint after, so an interrupted write is retried.
    warehouse.mark(STAGED_FILES, _STAGED, f"{batch}-{version.number}-{checksum}")
    if version.delivery not in warehouse.marks(STAR.table, LOADED_MARKER):
        raw_df = raw_df.selectExpr(f"{literal(file_name)} AS file_name", "*")
        lineage_columns = names(FILE_RECORD_FIELDS)
        tables = {
            STAGED_FILES: RULES.accepted(raw_df, lineage_columns),
            REJECTED_FILE_RECORDS: RULES.rejected(raw_df, lineage_columns),
        }
        warehouse.write_batches(tables, batch)
    warehouse.mark(STAGED_FILES, _STAMPS, f"{version.delivery}-{fingerprint}")
    return version


def read_yearly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files whose names end in a year into one raw DataFrame with a ``file_year`` column.

    Files must be well-formed, with one record per line. Each is parsed using its own header, and missing
    columns, including ``line_no``, are filled with nulls.
    """

    def read_file(file_name: str) -> DataFrame:
        if not _extract_year(file_name):
            raise ValueError(f"The name of {file_name} does not end in a year")
        df = with_lower_case_names(
            read_regular_csv(spark, f"{folder}/{file_name}", CSV)
        )
        lineage_exprs = (
            f"{_extract_year(file_name)} AS file_year",
            f"{parse_integer('line_no')} AS line_no",
        )
        return add_missing_columns(df, map(Field, ["line_no", *COLUMNS])).selectExpr(
            *lineage_exprs, *COLUMNS
        )

    return union_by_name(
        map_concurrently(spark, read_file, list_source_names(spark, folder)).values()
    )


def _extract_year(file_name: str) -> str | None:
    match = re.search(r"([0-9]{4})[^0-9]*$", file_name)
    return match and match[1]
