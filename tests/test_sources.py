"""Tests for the CSV and ZIP readers and the CSV writer, using random text with quotes, delimiters and line breaks."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.sinks.csv_files import LINE_END, write_csv
from starloom.sources.archives import extract_archive_blocks, read_archives
from starloom.sources.csv_files import read_csv, read_regular_csv, read_texts
from starloom.sources.csv_text import CsvScan, Dialect, split_text_blocks
from starloom.sources.tables import (
    SCAN_PARTITIONS_SETTING,
    read_tables,
    repartition_scan,
)
from tests.support import (
    assert_rows_equal,
    select_cells,
    make_df,
    parse_csv,
    get_physical_plan,
    read_zip_member,
    make_zip,
)

COLUMNS = ["a", "b", "c"]
CELL_FRAGMENTS = [
    *"x1 ,;\"\\'#\t\r\n",
    "\r\n",
    '""',
    "N/A",
    "é",
    "😀",
    "\N{LINE SEPARATOR}",
    "\N{NEXT LINE}",
]
SMALL_BLOCK_DIALECT = Dialect(";", block_records=3)


def random_cell(rng):
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(5)))


def random_csv_text(rng):
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}", line_end]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_end, quoting=quoting)
    writer.writerow(rng.sample([*COLUMNS, "un;known", "A"], rng.randint(1, 5)))
    for _ in range(rng.randrange(15)):
        writer.writerow([random_cell(rng) for _ in range(rng.randrange(6))])
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    return {f"{i}.zip": random_csv_text(rng) for i in range(300)} | {
        "inches.zip": 'a;b\n5" wheel;x\n7;8" rim\n',
        "long.zip": 'a;b\n"' + 'say ""hi""\n' * 9000 + '";x\n',
        "nothing.zip": "",
    }


def assert_scan_matches(scan, texts):
    expected_valid, expected_malformed = [], []
    for name, text in texts.items():
        header, records = parse_csv(text, ";")
        for record_no, record in enumerate(records, 1):
            if len(record) > len(header):
                expected_malformed.append((name, record_no))
            else:
                expected_valid.append(
                    (name, record_no, *select_cells(header, record, COLUMNS))
                )
    assert_rows_equal(scan.sound().select("url", "record_no", *COLUMNS), expected_valid)
    assert_rows_equal(scan.malformed.select("url", "record_no"), expected_malformed)
    assert_rows_equal(scan.files.select("url"), zip(texts))


def test_csv_parsing_matches_standard_library(spark, texts):
    blocks_df = split_text_blocks(
        make_df(spark, texts.items(), "url string, text string"),
        "text",
        SMALL_BLOCK_DIALECT,
    )
    assert "Python" not in get_physical_plan(blocks_df)
    assert_scan_matches(CsvScan(blocks_df, COLUMNS, SMALL_BLOCK_DIALECT), texts)


@pytest.mark.parametrize("piece_characters", [1, 7])
def test_archive_parsing_does_not_depend_on_chunk_size(spark, texts, piece_characters):
    short_texts = {name: text for name, text in texts.items() if name != "long.zip"}
    archives = [
        (name, make_zip({name.replace(".zip", ".csv"): text}))
        for name, text in short_texts.items()
    ]
    blocks_df = extract_archive_blocks(
        make_df(spark, archives, "url string, content binary"),
        SMALL_BLOCK_DIALECT,
        piece_characters,
    )
    assert_scan_matches(CsvScan(blocks_df, COLUMNS, SMALL_BLOCK_DIALECT), short_texts)


def test_large_file_is_split_across_partitions(large_scale):
    file_df = make_df(
        large_scale, [("big", "a\n" + "x\n" * 600)], "url string, text string"
    )
    blocks_df = split_text_blocks(file_df, "text", SMALL_BLOCK_DIALECT)
    assert (
        len({row[0] for row in blocks_df.selectExpr("spark_partition_id()").collect()})
        == 4
    )


def test_corrupt_archives_do_not_fail_scan_or_yield_partial_data(spark):
    # Build one corrupted copy of the archive for each byte offset.
    valid_zip = make_zip({"f.csv": "a;b\n" + "".join(f"{i};x\n" for i in range(20))})
    archives = {
        f"{offset}/f.zip": valid_zip[:offset]
        + bytes([valid_zip[offset] ^ 0x55])
        + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
    }
    blocks_df = extract_archive_blocks(
        make_df(spark, archives.items(), "url string, content binary"),
        SMALL_BLOCK_DIALECT,
        8,
    )
    block_counts_df = blocks_df.groupBy("url", "status").agg({"block": "count"})
    statuses = {
        url: read_zip_member(content, "f.csv")[0] for url, content in archives.items()
    }
    assert set(statuses.values()) == {"ok", "damaged", "no_member"}
    assert_rows_equal(
        block_counts_df,
        [(url, status, 7 if status == "ok" else 0) for url, status in statuses.items()],
    )


def test_input_files_are_discovered_recursively(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "one.csv").write_bytes(b'a\r\n"x\r\ny"\r\n')
    (tmp_path / "two.zip").write_bytes(make_zip({"two.csv": "a\nz"}))
    text_scan = CsvScan(
        split_text_blocks(read_texts(spark, str(tmp_path)), "file_text", Dialect()),
        ["a"],
        Dialect(),
    )
    archive_scan = CsvScan(
        extract_archive_blocks(read_archives(spark, str(tmp_path)), Dialect()),
        ["a"],
        Dialect(),
    )
    assert_rows_equal(
        text_scan.sound().select("a").union(archive_scan.sound().select("a")),
        [("x\r\ny",), ("z",)],
    )


def test_csv_round_trip_preserves_all_cells(spark, tmp_path):
    rng, path = random.Random(7), tmp_path / "out"
    rows = [(str(i), random_cell(rng), random_cell(rng)) for i in range(3000)]
    write_csv(
        make_df(spark, [("old", "old", "old")], "a string, b string, c string"),
        str(path),
    )
    write_csv(make_df(spark, rows, "a string, b string, c string"), str(path))
    assert_rows_equal(
        (
            record
            for part_file in path.glob("*.csv")
            for record in parse_csv(part_file.read_bytes().decode())[1]
        ),
        rows,
    )
    for result_df in (
        read_regular_csv(spark, str(path), Dialect(), LINE_END),
        read_csv(spark, str(path), Dialect()),
    ):
        assert_rows_equal(
            result_df.select(*COLUMNS),
            [select_cells(COLUMNS, row, COLUMNS) for row in rows],
        )


@pytest.mark.parametrize("output", ["in/a.csv", "in", "in/a.csv/parts", "other/../in/"])
def test_output_path_overlapping_input_is_rejected(spark, tmp_path, output):
    input_path = tmp_path / "in" / "a.csv"
    input_path.parent.mkdir()
    input_path.write_text("a\n1\n")
    with pytest.raises(ValueError, match="overlaps"):
        write_csv(spark.range(1), f"file:{tmp_path}/{output}", inputs=[str(input_path)])
    assert input_path.read_text() == "a\n1\n"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_numbers_multiline_records_in_file_order(
    large_scale, tmp_path, line_end
):
    session = large_scale.newSession()
    rng = random.Random(9)
    path = tmp_path / "large.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (random_cell(rng), "x\n\n" * 150 * (i == 9), random_cell(rng))
        for i in range(600)
    ]
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [COLUMNS, *rows[:50], [], [], *rows[50:]]
        )
    result_df = read_csv(session, str(path), Dialect())
    expected = [
        (record_no, *select_cells(COLUMNS, row, COLUMNS), None, None)
        for record_no, row in enumerate(rows, start=1)
    ]
    assert_rows_equal(result_df, expected)
    assert len(result_df.inputFiles()) > 4


def test_malformed_records_are_flagged_or_raise_instead_of_being_truncated(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("b;a\n1;2\n3\n4;5;6\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_regular_csv(spark, str(tmp_path), Dialect(";")).select("a").collect()
    (tmp_path / "2.csv").write_text('b;a\n7";N/A\n8;"open\n9;10')
    assert_rows_equal(
        read_csv(spark, str(tmp_path), Dialect(";"), columns=["b"]),
        [
            (1, "1", None, None),
            (2, "3", None, None),
            (3, "4", "4;5;6", "too_many_cells"),
            (4, '7"', None, None),
            (5, "8", '8;"open', "unclosed_quote"),
            (5, "9", "9;10", "unclosed_quote"),
        ],
    )


def test_selected_columns_follow_file_order_and_must_exist(spark, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text("c,b,a\n1,2,3\n")
    assert read_csv(spark, str(path), Dialect(), columns=["a", "c"]).columns[1:-2] == [
        "c",
        "a",
    ]
    with pytest.raises(ValueError, match="lacks these columns: d"):
        read_csv(spark, str(path), Dialect(), columns=["a", "d"])


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_regular_csv(spark, str(tmp_path), Dialect()).collect()
    with pytest.raises(ValueError, match="headers differ"):
        read_csv(spark, str(tmp_path), Dialect())


def test_tables_with_different_schemas_are_read_in_one_scan_with_source_labels(
    spark, tmp_path
):
    pq.write_table(pa.table({"b": ["1"]}), tmp_path / "old.parquet")
    make_df(spark, [("2", "3", "x")], "b string, a string, extra string").write.parquet(
        str(tmp_path / "new.parquet")
    )
    result_df = read_tables(
        spark, str(tmp_path), {1: "old", 2: "new"}, "a string, b string", "source"
    )
    assert_rows_equal(result_df, [(1, None, "1"), (2, "3", "2")])
    assert "Union" not in get_physical_plan(result_df)


def test_scan_is_repartitioned_only_when_configured(spark):
    session = spark.newSession()
    assert "Exchange" not in get_physical_plan(repartition_scan(session.range(9)))
    session.conf.set(SCAN_PARTITIONS_SETTING, "3")
    assert "RoundRobinPartitioning(3)" in get_physical_plan(
        repartition_scan(session.range(9))
    )
