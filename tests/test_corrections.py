"""Tests for corrections to a published star schema: rejected changes, reloads and VIN typos. All data is synthetic."""

import pytest
from starloom.plans.registry.corrections import (
    fact_by_year,
    merge_mistyped_vehicles,
    publish_years,
    reload_year,
)
from starloom.plans.registry.model import CAR_FUEL, STAGE_REGISTRATIONS, STAR
from starloom.plans.registry.staging import staged_registrations
from starloom.plans.registry.vehicles import mistyped_vins
from tests.odd_rows import registrations
from tests.support import assert_rows_equal, write_raw_tables


def seen(vin, count, plate):
    return [{"vin": vin, "n_reg_new": plate}] * count


def test_reload_overwrites_only_target_year_and_preserves_dimension_members(
    spark, warehouse, tmp_path
):
    def stage_year(year, *fuels):
        tables = {
            f"registrations_{year}": registrations([{"fuel": fuel} for fuel in fuels])
        }
        return staged_registrations(
            spark, write_raw_tables(tmp_path / "".join(fuels), **tables), [year]
        )

    publish_years(
        warehouse, {2021: stage_year(2021, "M"), 2022: stage_year(2022, "M", "Z")}
    )
    assert reload_year(warehouse, 2022, stage_year(2022, "A", "A"), "second")
    assert not reload_year(warehouse, 2022, stage_year(2022, "A", "A"), "second")
    with pytest.raises(ValueError, match="cannot be replaced"):
        reload_year(warehouse, 2020, stage_year(2020, "Q"), "second")
    assert_rows_equal(warehouse.read(CAR_FUEL.table), enumerate("MZA", start=1))
    assert_rows_equal(
        fact_by_year(warehouse).select("file_year", CAR_FUEL.key),
        [(2021, 1), (2022, 3), (2022, 3)],
    )
    assert_rows_equal(warehouse.read(STAGE_REGISTRATIONS).select("fuel"), zip("MAA"))


def test_detects_vin_typos_without_flagging_sequential_fleet_vins(spark, tmp_path):
    vin_counts_by_plate = {
        "DEALER1": {f"EVEN{key:013}": 3 for key in range(1, 21)},
        "DEALER2": {f"VARY{key:013}": 1 + key % 4 for key in range(1, 21)},
        "SLIPS": {
            "TESTABCDEFGH12345": 3,
            "TESTABCDEFGH12346": 1,
            "TESTACDEFGH12345": 1,
        },
        "UNRELATED": {"TESTABCDEFGH12347": 1},
        "TIE": {"TIED0000000000001": 1, "TIED0000000000007": 1},
        "PASSED ON": {"REAL0000000000001": 2, "REAL0000000000002": 1},
        "EARLIER": {"REAL0000000000002": 2},
    }
    entries = (
        (vin, count, plate)
        for plate, counts in vin_counts_by_plate.items()
        for vin, count in counts.items()
    )
    rows = registrations([row for entry in entries for row in seen(*entry)])
    typos_df = mistyped_vins(spark, write_raw_tables(tmp_path, registrations_2021=rows))
    assert_rows_equal(
        typos_df.select("vin", "verdict", "usual_vin"),
        [
            *(
                (vin, "slip", "TESTABCDEFGH12345")
                for vin in ("TESTABCDEFGH12346", "TESTACDEFGH12345")
            ),
            *(
                (vin, "undecided", None)
                for vin in (
                    "TIED0000000000001",
                    "TIED0000000000007",
                    "REAL0000000000001",
                )
            ),
        ],
    )
