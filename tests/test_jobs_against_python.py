"""Check exact jobs that have no SQL equivalent against brute-force Python, using sample and edge-case rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.plans.registry.model import COLUMNS
from starloom.plans.rentals.model import HOST_COLUMNS, ID_COLUMNS
from tests.support import (
    RAW_COLUMNS,
    assert_rows_equal,
    select_cells,
    jobs,
    parse_csv,
    read_raw_rows,
    stated,
    to_tuples,
    read_zip_member,
    write_raw_tables,
)

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


@pytest.fixture(scope="module")
def data_dir(dirty_dir):
    return dirty_dir


@pytest.fixture(scope="module")
def archives(data_dir):
    """Return the URL, member name, status, header and records of each archive."""
    parsed_archives = []
    for row in read_raw_rows(data_dir, "registry_archives"):
        member = row["url"].rpartition("/")[2].replace(".zip", ".csv")
        status, text = read_zip_member(row["content"], member)
        parsed_archives.append((row["url"], member, status, *parse_csv(text, ";")))
    return parsed_archives


@pytest.fixture(scope="module")
def archive_records(archives):
    return [
        (url, record_no, *select_cells(header, record, map(str.upper, COLUMNS)))
        for url, _, _, header, records in archives
        for record_no, record in enumerate(records, 1)
        if len(record) <= len(header)
    ]


@pytest.fixture(scope="module")
def archives_as_year(archive_records, tmp_path_factory):
    """Write the archive records as a yearly raw table so the reference SQL can run against them."""
    rows = [
        dict(zip(COLUMNS, record[2:], strict=True), line_no=line)
        for line, record in enumerate(archive_records)
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("delivered"), registrations_2021=rows
    )


@pytest.fixture(scope="module")
def files(data_dir):
    return {
        row["file_path"]: parse_csv(row["file_text"])
        for row in read_raw_rows(data_dir, "rental_files")
    }


@pytest.fixture(scope="module")
def staged_files(files, tmp_path_factory):
    """Map each export file to its record count, rejected count and staged rows."""
    results_by_path = {}
    for path, (header, records) in files.items():
        entity = path.rpartition("/")[2].removesuffix(".csv")
        if entity not in ("hosts", "listings", "calendar"):
            continue
        columns = RAW_COLUMNS[f"rental_{entity}"]
        rows = []
        for record in records:
            row = dict(zip(columns, select_cells(header, record, columns), strict=True))
            ids = {name: row[name] or "" for name in ID_COLUMNS if name in row}
            if len(record) <= len(header) and all(
                text.isdigit() and int(text) < 2**63 for text in ids.values()
            ):
                rows.append(row | {name: int(text) for name, text in ids.items()})
        folder = write_raw_tables(
            tmp_path_factory.mktemp("file"), **{f"rental_{entity}": rows}
        )
        staged = stated(folder, f"stage_{entity}").to_pylist()
        results_by_path[path] = (
            len(records),
            len(records) - len(rows if entity == "calendar" else staged),
            staged,
        )
    return results_by_path


@jobs("zip_csv_scan")
def test_zip_csv_scan_returns_archive_records(result, archive_records):
    assert_rows_equal(to_tuples(result), archive_records)


@jobs("archive_manifest")
def test_manifest_describes_each_archive(result, archives):
    expected = []
    for url, member, status, header, records in archives:
        width_diffs = [len(record) - len(header) for record in records]
        stats = (
            len(header),
            "VIN" in header,
            len(records),
            sum(n < 0 for n in width_diffs),
            sum(n > 0 for n in width_diffs),
        )
        expected.append(
            (url, member, status, *(stats if status == "ok" else [None] * 5))
        )
    assert {row[2] for row in expected} == {"ok", "damaged", "no_member"}
    assert_rows_equal(to_tuples(result), expected)


@jobs("resent_archives")
def test_detects_duplicate_archives_by_record_content(
    result, data_dir, archive_records
):
    records_by_url = defaultdict(Counter)
    first_urls = {}
    expected = []
    for url, _, *cells in archive_records:
        records_by_url[url][tuple(cells)] += 1
    for _, url in sorted(
        (row["fetched_at"], row["url"])
        for row in read_raw_rows(data_dir, "registry_archives")
    ):
        first_url = first_urls.setdefault(frozenset(records_by_url[url].items()), url)
        if records_by_url[url] and url != first_url:
            expected.append((url, first_url, records_by_url[url].total()))
    assert (
        "https://test.example/resent.zip",
        "https://test.example/sent.zip",
        3,
    ) in expected
    assert_rows_equal(to_tuples(result), expected)


def inferred_type(cells):
    if cells and all(
        re.fullmatch(r" *[+-]?[0-9]+ *", cell or "") and -(2**63) <= int(cell) < 2**63
        for cell in cells
    ):
        return "bigint"
    return (
        "double"
        if cells and all(re.fullmatch(NUMBER_PATTERN, cell or "0") for cell in cells)
        else "string"
    )


def build_expected_rentals_tables(data_dir):
    """Yield the 13 rentals tables from the reference SQL, adding surrogate keys to dimensions that lack them."""
    lookup_dims = (
        "dim_property_type",
        "dim_room_type",
        "dim_hosts_neighbourhood",
        "dim_hosts_response_time",
    )
    statement_by_table = {
        **{
            name: name
            for name in (
                "stage_hosts",
                "stage_listings",
                "stage_calendar",
                *lookup_dims,
            )
        },
        **dict.fromkeys(("dim_location", "dim_listings"), "position_rows"),
        "dim_hosts_since": "joining_days",
        "dim_apartment": "apartment_rows",
        "dim_hosts": "host_rows",
        "dim_listing_price": "price_rows",
    }
    for name, statement in statement_by_table.items():
        table = stated(data_dir, statement)
        if name.startswith("dim_") and "id" not in table.column_names:
            table = table.append_column("id", [range(len(table))])
        yield name, table
