"""Tests for streaming jobs with late data, duplicate rows and a failure in the second micro-batch."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans.registry.deliveries import STAGED_DELIVERIES, UNUSABLE_ARCHIVES
from starloom.plans.registry.model import CAR_FUEL, STAR
from starloom.streaming import registry, rentals
from starloom.streaming.batches import read_landing
from tests.odd_rows import REGISTRATION, registrations
from tests.support import assert_rows_equal, make_df, with_write_failure, make_zip


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def run_with_crash(warehouse, landing):
    """Return a runner that processes one batch, injects a table write failure in the second, and restarts the job."""

    def run(start_query, first_batch, second_batch, failing_table):
        pq.write_table(pa.Table.from_pylist(first_batch), f"{landing}/first.parquet")
        start_query(warehouse).awaitTermination()
        pq.write_table(pa.Table.from_pylist(second_batch), f"{landing}/second.parquet")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query(with_write_failure(warehouse, failing_table)).awaitTermination()
        start_query(warehouse).awaitTermination()

    return run


@pytest.fixture
def arriving(spark, landing):
    return registry.read_registration_stream(spark, landing, 2021)


def test_archive_records_are_staged_exactly_once(
    spark, warehouse, landing, run_with_crash
):
    content = make_zip({"f.csv": "BRAND\nA\nA\n"})
    second_batch = [
        {"url": "again/f.zip", "content": content},
        {"url": "cut/f.zip", "content": content[:9]},
    ]
    stream_df = read_landing(spark, landing, registry.ARCHIVE_SCHEMA)
    first_batch = [{"url": "f.zip", "content": content}]
    run_with_crash(
        lambda sink: registry.stage_archives(stream_df, sink),
        first_batch,
        second_batch,
        UNUSABLE_ARCHIVES,
    )
    expected = [
        (url, record_no, "A")
        for url in ("f.zip", "again/f.zip")
        for record_no in (1, 2)
    ]
    assert_rows_equal(
        warehouse.read(STAGED_DELIVERIES).select("url", "record_no", "brand"), expected
    )
    assert_rows_equal(warehouse.read(UNUSABLE_ARCHIVES), [("cut/f.zip", "damaged")])


def test_late_record_does_not_overwrite_latest_vehicle_state(
    warehouse, arriving, run_with_crash
):
    first_batch = registrations([{"n_reg_new": "N/A"}])
    second_batch = registrations([{"d_reg": "2020-1-1", "oper_code": "9"}], 9)
    run_with_crash(
        lambda sink: registry.track_vehicles(arriving, sink),
        first_batch,
        second_batch,
        registry.VEHICLE_STATE,
    )
    expected = (
        REGISTRATION["vin"],
        date(2021, 4, 3),
        "100",
        "0510100000",
        None,
        date(2020, 1, 1),
        2,
    )
    assert_rows_equal(registry.vehicle_state(warehouse), [expected])


def test_nights_are_deduplicated_and_attributed_to_min_host_id(
    spark, warehouse, landing, run_with_crash
):
    def make_calendar_rows(*rows):
        return [
            {"listing_id": listing_id, "date": day, "available": available}
            for listing_id, day, available in rows
        ]

    listings_df = make_df(spark, [(1, 8), (1, 7)], "id bigint, host_id bigint")
    stream_df = read_landing(
        spark, landing, rentals.CALENDAR_SCHEMA, max_batch_bytes=10**6
    )
    first_batch = make_calendar_rows(
        (1, "2016-01-05", "f"), (1, "2016-01-06", "t"), (2, "2016-01-05", None)
    )
    second_batch = make_calendar_rows(
        (1, "2016-1-5", "f"),
        (1, "2016-01-05", "t"),
        (1, "2016-01-02", "T"),
        (1, "soon", "f"),
    )
    run_with_crash(
        lambda sink: rentals.count_host_nights(stream_df, listings_df, sink),
        first_batch,
        second_batch,
        rentals.HOST_NIGHTS,
    )
    month_start, jan_2, jan_5 = (date(2016, 1, day) for day in (1, 2, 5))
    expected = [(7, month_start, 2, jan_2, jan_5), (None, month_start, 1, jan_5, jan_5)]
    assert_rows_equal(rentals.get_host_nights_table(warehouse).read(), expected)
