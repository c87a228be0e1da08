"""Test data builders, assertion helpers, and Python reference implementations of the Spark logic."""

import csv
import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.text import MISSING_MARKERS
from starloom.model import Table
from starloom.plans.registry.model import COLUMNS, YEARS
from starloom.plans.rentals.model import HOST_COLUMNS, ID_COLUMNS, LISTING_COLUMNS
from starloom.plans.statements import load_statements
from starloom.sinks.warehouse import Warehouse

_AFTER_HOST_ID = LISTING_COLUMNS.index("host_id") + 1
RAW_COLUMNS = {
    **{
        f"registrations_{year}": [
            "line_no",
            *(name for name in COLUMNS if (year, name) != (2020, "vin")),
        ]
        for year in YEARS
    },
    "registry_archives": ["url", "fetched_at", "content"],
    "rental_hosts": HOST_COLUMNS,
    "rental_listings": LISTING_COLUMNS,
    "rental_export": [
        *LISTING_COLUMNS[:_AFTER_HOST_ID],
        *HOST_COLUMNS[1:],
        *LISTING_COLUMNS[_AFTER_HOST_ID:],
    ],
    "rental_calendar": ["listing_id", "date", "available", "price"],
    "rental_files": ["file_path", "file_text"],
}
_RAW_TYPES = {
    **dict.fromkeys(("line_no", *ID_COLUMNS), pa.int64()),
    "fetched_at": pa.timestamp("us"),
    "content": pa.binary(),
}

statements = cache(load_statements)


def write_raw_tables(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write all raw tables as Parquet. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, columns in RAW_COLUMNS.items():
        schema = pa.schema(
            (name, _RAW_TYPES.get(name, pa.string())) for name in columns
        )
        pq.write_table(
            pa.Table.from_pylist(list(rows.pop(table, [])), schema),
            folder / f"{table}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def to_csv_text(rows: Sequence[Mapping], separator: str = ",") -> str:
    """Serialize rows to CSV, using the first row's keys as the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(rows[0]), delimiter=separator, lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each raw table registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table in RAW_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@cache
def stated(data_dir: str, name: str) -> pa.Table:
    """Run the library's named reference SQL statement in DuckDB and cache the result."""
    return run_sql(data_dir, statements()[name])


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert (
            row == other or all(map(_is_close, row, other)) and len(row) == len(other)
        ), f"{row} instead of {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row and column order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert sorted(actual_table.column_names) == sorted(expected.column_names)
    expected = expected.select(actual_table.column_names)
    assert (
        actual_table.schema.types == expected.schema.types
    ), f"{actual_table.schema} instead of {expected.schema}"
    assert_rows_equal(to_tuples(actual_table), to_tuples(expected))


def jobs(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test by job name; the ``result`` fixture provides each job's output."""
    return pytest.mark.parametrize("job", names)


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_raw_rows(data_dir: str, table: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(
        f"{data_dir}/{table}.parquet", columns=RAW_COLUMNS[table]
    ).to_pylist()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids starting Python workers on every action."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def linked_groups(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Compute the connected components of a small graph by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def is_one_edit_apart(text: str, other: str) -> bool:
    """Return whether two strings have a Levenshtein distance of exactly 1."""
    short, long = sorted((text, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def pairwise_haversine_metres(
    latitudes: Sequence[float], longitudes: Sequence[float]
) -> np.ndarray:
    """Compute the pairwise great-circle distance matrix in metres using the haversine formula."""
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    lat_term = np.sin(np.subtract.outer(lat, lat) / 2) ** 2
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat))
        * np.sin(np.subtract.outer(lon, lon) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1)))


def parse_csv(text: str, separator: str = ",") -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and records using the standard library."""
    lines = io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header, *records = [
        record for record in csv.reader(lines, delimiter=separator) if record
    ] or [[]]
    return header, records


def select_cells(
    header: Sequence[str], record: Sequence[str], columns: Iterable[str]
) -> list[str | None]:
    """Select columns from a record. Absent fields, empty strings and missing-value markers become ``None``."""
    cells = {
        name: cell
        for name, cell in zip(header, record, strict=False)
        if cell not in ("", *MISSING_MARKERS)
    }
    return [cells.get(name) for name in columns]


def read_zip_member(content: bytes, member: str) -> tuple[str, str]:
    """Read a ZIP member using the standard library and return ``(status, text)``."""
    try:
        return "ok", zipfile.ZipFile(io.BytesIO(content)).read(member).decode()
    except KeyError:
        return "no_member", ""
    except Exception:
        return "damaged", ""


class Stopped(Exception):
    """Raised to simulate a process crash."""


def with_write_failure(
    warehouse: Warehouse, failing_table: Table, failing_batch: str | None = None
) -> Warehouse:
    """Return a warehouse with the same root that raises ``Stopped`` instead of writing the given table or batch."""

    class FailingWarehouse(Warehouse):
        def replace(self, table, rows, batch=None):
            if table == failing_table and failing_batch is None:
                raise Stopped
            super().replace(table, rows, batch)

        def write_batch(self, table, rows, batch):
            if table == failing_table and failing_batch in (None, batch):
                raise Stopped
            super().write_batch(table, rows, batch)

    return FailingWarehouse(warehouse.spark, warehouse.root)
