"""Tests for ingesting raw supplier CSV files. All records are synthetic, and some are intentionally malformed."""

import os
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.operators.star import denormalize_star
from starloom.plans.registry.folders import (
    REJECTED_FILE_RECORDS,
    STAGED_FILES,
    load_folder,
    read_yearly_files,
)
from starloom.plans.registry.model import CAR_FUEL, STAR
from starloom.sinks.publishing import read_star
from tests.odd_rows import make_registry_csv
from tests.support import Stopped, assert_rows_equal, with_write_failure


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


def read_flattened_star(warehouse, *columns):
    return denormalize_star(STAR, read_star(warehouse, STAR)).select(*columns)


def test_file_year_is_parsed_from_file_name(spark, folder):
    (folder / "cars_2020.csv").write_text("BRAND;LINE_NO\nA;1\n")
    (folder / "cars_2021.csv").write_text("VIN;BRAND\nV;B\n")
    df = read_yearly_files(spark, str(folder))
    assert_rows_equal(
        df.select("file_year", "line_no", "brand", "vin"),
        [(2020, 1, "A", None), (2021, None, "B", "V")],
    )
    (folder / "cars.csv").write_text("BRAND\nC\n")
    with pytest.raises(ValueError, match="cars.csv does not end in a year"):
        read_yearly_files(spark, str(folder))


def test_interrupted_load_resumes_and_new_file_for_same_year_loads_once(
    warehouse, folder
):
    command = ["registry-years", str(folder), warehouse.root]
    (folder / "cars_2021.csv").write_text(make_registry_csv([{}]) + ";" * 25 + "\n")
    main(command)
    (folder / "cars_2022.csv").write_text(make_registry_csv([{"fuel": "DIESEL"}, {}]))
    with pytest.raises(Stopped):
        load_folder(with_write_failure(warehouse, STAR.table), str(folder))
    with pytest.raises(SystemExit, match="not completely loaded"):
        main(["verify", "registry", warehouse.root])
    (folder / "b_2022.csv").write_text(make_registry_csv([{"fuel": "COAL"}]))
    main(command)
    paths_before_rerun = sorted(Path(warehouse.root).rglob("*"))
    main(command)
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before_rerun
    assert_rows_equal(
        warehouse.read(CAR_FUEL.table), [(1, "PETROL"), (2, "DIESEL"), (3, "COAL")]
    )
    assert_rows_equal(
        warehouse.read(STAR.table).select(CAR_FUEL.key), zip([1, 1, 2, 3])
    )
    rejected_df = warehouse.read(REJECTED_FILE_RECORDS).selectExpr(
        "file_name", "record_no", "faults[0].reason"
    )
    assert_rows_equal(rejected_df, [("cars_2021.csv", 2, "too_many_cells")])


def test_row_limit_loads_first_records_and_full_reload_requires_replace_changed(
    warehouse, folder
):
    models = ["LINE1\nLINE2", "LINE1\r\nLINE2", *map(str, range(23))]
    (folder / "2021.csv").write_text(
        make_registry_csv([{"model": model} for model in models]), newline=""
    )
    command = ["registry-years", str(folder), warehouse.root]
    main([*command, "--row-limit", "19"])
    os.utime(folder / "2021.csv", (1, 1))
    main([*command, "--row-limit", "10"])
    with pytest.raises(SystemExit, match="2021.csv has changed"):
        main(command)
    assert_rows_equal(
        warehouse.read(STAGED_FILES).select("record_no", "model"),
        enumerate(models[:10], start=1),
    )
    main([*command, "--replace-changed"])
    assert_rows_equal(
        read_flattened_star(warehouse, "model", "n_reg_new"),
        [(model, "AA01") for model in models],
    )
    (folder / "2021.csv").write_text(make_registry_csv([{}]))
    with pytest.raises(SystemExit, match="2021.csv has changed"):
        main(command)
