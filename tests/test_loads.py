"""End-to-end tests for loading files through the CLI and resuming interrupted loads."""

import pytest

from starloom.cli import main
from starloom.plans.registry.deliveries import STAGED_DELIVERIES
from starloom.plans.registry.model import CAR_FUEL, STAR
from starloom.plans.registry.staging import head_per_file
from starloom.plans.rentals import model as rentals
from tests.odd_rows import HOST, LISTING, registrations, make_registry_csv
from tests.support import (
    RAW_COLUMNS,
    assert_rows_equal,
    to_csv_text,
    get_physical_plan,
    write_raw_tables,
    make_zip,
)


def test_registry_command_loads_zip_files_up_to_a_row_limit(
    warehouse, tmp_path, capsys
):
    folder = tmp_path / "downloads"
    folder.mkdir()
    edge_cases = [
        {"d_reg": "2021-12-31", "fuel": ""},
        {"d_reg": "31.12.2011"},
        {"d_reg": "never"},
    ]
    (folder / "a.zip").write_bytes(make_zip({"a.csv": make_registry_csv([{}] * 30)}))
    (folder / "b.zip").write_bytes(make_zip({"b.csv": make_registry_csv(edge_cases)}))
    (folder / "c.zip").write_bytes(b"not an archive")
    main(["registry", str(folder), warehouse.root, "--row-limit", "25"])
    assert_rows_equal(warehouse.read(CAR_FUEL.table), [(1, None), (2, "PETROL")])
    assert_rows_equal(
        warehouse.read(STAR.table).select("date_id", "car_fuel_id"),
        [(3381, 2)] * 20 + [(3653, 1)],
    )
    assert_rows_equal(
        warehouse.spark.read.parquet(warehouse.path("unusable_archives")).select(
            "status"
        ),
        [("damaged",)],
    )
    assert_rows_equal(
        warehouse.spark.read.parquet(warehouse.path("rejected_records")).select(
            "d_reg"
        ),
        [("never",)],
    )
    report = capsys.readouterr().out
    assert (
        "fact_registrations: 21 rows" in report
        and "unusable_archives: 1 rows set aside" in report
    )


@pytest.mark.parametrize("command", ["rentals", "rentals-export"])
def test_rentals_commands_load_csv_files(warehouse, tmp_path, command):
    folder = tmp_path / "export"
    about = 'Says "hi", then\nstarts a new line'
    folder.mkdir()
    overrides = [
        {"host_about": about},
        {"id": 2, "property_type": None, "host_since": "2016-01-02"},
    ]
    export_rows = [
        dict.fromkeys(RAW_COLUMNS["rental_export"]) | HOST | LISTING | override
        for override in overrides
    ]
    for name in ("hosts", "listings"):
        (folder / f"{name}.csv").write_text(to_csv_text(export_rows))
    (folder / "calendar.csv").write_text(
        "listing_id,date,available\n1,2016-01-04,t\n1,2016-01-05,\n"
    )
    input_paths = (
        [folder]
        if command == "rentals"
        else [folder / "listings.csv", folder / "calendar.csv"]
    )
    main([command, *map(str, input_paths), warehouse.root])
    assert_rows_equal(
        warehouse.read(rentals.APARTMENT.table), [(1, 1, 1, 4, 1, 2, None, None)]
    )
    assert_rows_equal(
        warehouse.read(rentals.HOSTS.table),
        [(1, "Test", 1415, 1, 1, about, 96.0, None, True, False, False)],
    )
    assert_rows_equal(
        warehouse.read(rentals.LISTINGS.table), [(1, 47.5, -122.25), (2, 47.5, -122.25)]
    )
    assert_rows_equal(warehouse.read(rentals.STAGE_CALENDAR), [(1, "2016-01-05")])


def test_rejects_input_path_inside_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="apart from the input"):
        main(["rentals", str(tmp_path / "stage_hosts"), str(tmp_path)])


def test_jobs_are_listed_and_run_by_name(warehouse, tmp_path, capsys):
    main(["jobs"])
    assert "stage_hosts " in capsys.readouterr().out
    data_dir = write_raw_tables(tmp_path / "raw", rental_hosts=[HOST])
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "stage_hosts",
            data_dir,
            "--warehouse",
            warehouse.root,
            "--result",
            result_path,
        ]
    )
    assert_rows_equal(
        warehouse.spark.read.parquet(result_path),
        warehouse.read(rentals.STAGE_HOSTS).collect(),
    )


def test_rejected_rows_count_toward_row_limit(spark, tmp_path):
    long_file = registrations([{"d_reg": "never"}] + [{}] * 29)
    short_file = registrations([{}] * 7)
    data_dir = write_raw_tables(
        tmp_path, registrations_2020=long_file[::-1], registrations_2021=short_file
    )
    limited_df = head_per_file(spark, data_dir, [25]).select("file_year", "line_no")
    assert_rows_equal(
        limited_df,
        [(2020, row["line_no"]) for row in long_file[1:20]]
        + [(2021, row["line_no"]) for row in short_file],
    )
    assert "LessThanOrEqual(line_no,58)" in get_physical_plan(limited_df)
    with pytest.raises(ValueError, match="at least 10"):
        head_per_file(spark, data_dir, [9])


def test_stream_command_appends_only_new_archives_to_existing_warehouse(
    warehouse, tmp_path
):
    def write_archive(folder, fuel):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / f"{fuel}.zip").write_bytes(
            make_zip({f"{fuel}.csv": make_registry_csv([{"fuel": fuel}])})
        )
        return str(tmp_path / folder)

    main(["registry", write_archive("downloads", "C"), warehouse.root])
    for fuel in "BA":
        main(
            [
                "registry-stream",
                write_archive("arrivals", fuel),
                warehouse.root,
                "--star",
            ]
        )
    assert_rows_equal(warehouse.read(STAGED_DELIVERIES).select("fuel"), zip("ABC"))
    assert_rows_equal(warehouse.read(CAR_FUEL.table), enumerate("CBA", start=1))
    assert_rows_equal(warehouse.read(STAR.table).select(CAR_FUEL.key), zip([1, 2, 3]))
