"""Tests for WARC round trips and for reading archives written by other tools."""

import gzip
from datetime import UTC, datetime

import pytest

from starloom.llm.warc import read_captures, write_warc
from starloom.llm.warc_records import read_records
from tests.llm.brute_force import payload_digest
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns

NOW = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
SCHEMA = "page_id long, url string, html string"


def record(record_type, record_id, block=b"", *headers):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_round_trip_preserves_pages(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    warc_dir = str(tmp_path / "warc")
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "é" * 3_000_000,
        *["<p>copy</p>"] * 30,
    ]
    pages = [
        (100 - n, f"https://user@example.org/{n}?q#top", body)
        for n, body in enumerate(bodies)
    ]
    write_warc(spark.createDataFrame(pages, SCHEMA), warc_dir, NOW, pages_per_file=4)
    captures_df, corrupt_df = read_captures(spark, warc_dir)
    captures_by_page = {
        int(row.metadata[0].fields[0].value): row for row in captures_df.collect()
    }
    assert corrupt_df.count() == 0 and len(
        captures_by_page
    ) == captures_df.count() == len(pages)
    for page_id, url, html in pages:
        row, payload = captures_by_page[page_id], (html or "").encode()
        original_id = min(
            other_id for other_id, _, body in pages if (body or "") == (html or "")
        )
        digest = payload_digest(payload)
        assert (row.payload, row.payload_bytes, row.payload_digest) == (
            payload,
            len(payload),
            digest,
        )
        type_and_ref = (
            ("response", None)
            if original_id == page_id
            else ("revisit", captures_by_page[original_id].capture_id)
        )
        assert (row.record_type, row.refers_to) == type_and_ref
        assert (row.response.url, row.response.date) == (url, "2024-05-06T07:08:09Z")
        requests = [(req.start_line, req.fields) for req in row.requests]
        assert requests == [
            (f"GET /{100 - page_id}?q HTTP/1.1", [("host", "example.org")])
        ]
    responses_df = read_records(spark, warc_dir).filter("record_type = 'response'")
    assert (
        responses_df.filter("NOT declared_digest <=> 'sha1:' || payload_digest").count()
        == 0
    )


def test_joins_records_across_files_in_either_reference_direction(spark, tmp_path):
    content_type = "Content-Type: application/http;\r\n\tmsgtype=response"
    concurrent_headers = ("WARC-Concurrent-To: <q1>", "WARC-Concurrent-To: <m1>")
    gzip_records = [
        record("warcinfo", "w"),
        record(
            "response",
            "r1",
            b"HTTP/1.0 200 OK\nA: b\n\nbody",
            content_type,
            *concurrent_headers,
        ),
    ]
    plain_records = [
        record("request", "q1"),
        record("metadata", "m1"),
        record("metadata", "m2", b"", "WARC-Concurrent-To: <r1>"),
        record("revisit", "r2", b"", "WARC-Refers-To: <r1>"),
        record("revisit", "r3", b"", "WARC-Refers-To: <gone>"),
        record("request", "q4", b"", "WARC-Concurrent-To: <r4>"),
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "again.warc").write_bytes(b"".join(gzip_records + plain_records))
    actual = [
        (
            row.capture_id,
            row.payload,
            [related.record_id for related in row.requests + row.metadata],
        )
        for row in read_captures(spark, str(tmp_path))[0]
        .orderBy("capture_id")
        .collect()
    ]
    assert actual == [
        ("<r1>", b"body", ["<q1>", "<m1>", "<m2>"]),
        ("<r2>", b"body", []),
        ("<r3>", None, []),
        ("<r4>", None, ["<q4>"]),
    ]


def test_reports_corrupt_files_and_keeps_earlier_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "r1", b"kept") + record("resource", "r2", b"x" * 50)[:-30]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record("resource", "r3", bytes(range(256))))[:-60]
    )
    (tmp_path / "other.txt").write_bytes(b"no archive")
    captures_df, corrupt_df = read_captures(spark, str(tmp_path))
    assert [row.payload for row in captures_df.collect()] == [b"kept"]
    assert sorted(row.file.rpartition("/")[2] for row in corrupt_df.collect()) == [
        "cut.warc",
        "cut.warc.gz",
        "other.txt",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        (1, "a b\r\nX: y", "long enough"),
        (1, "a b\r\nX: y", "long enough"),
        (None, None, "long enough"),
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([*rows, (2, "u2", "s"), (3, "u3", "s")], SCHEMA),
        "digest",
        "payload",
    )
    write_warc(pages_df, str(tmp_path / "some"), NOW, min_revisit_bytes=2)
    actual = (
        read_captures(spark, str(tmp_path / "some"))[0]
        .select("response.url", "record_type")
        .collect()
    )
    expected_types = {
        "a%20b%0D%0AX:%20y": "response",
        "about:blank": "revisit",
        "u2": "response",
        "u3": "response",
    }
    assert sorted(actual) == list(expected_types.items())
    write_warc(pages_df.filter("page_id = 7"), str(tmp_path / "none"), NOW)
    assert [df.count() for df in read_captures(spark, str(tmp_path / "none"))] == [0, 0]
