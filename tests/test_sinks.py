"""Tests for table sinks: overwriting, appending, publishing and recovering from partial writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from starloom.model import ID_FIELD, Calendar, Field, LookupDimension, StarSchema, Table
from starloom.operators.star import build_star, denormalize_star
from starloom.sinks.catalog import Namespace
from starloom.sinks.csv_files import write_csv
from starloom.sinks.database import Database
from starloom.sinks.keyed import KeyedTable
from starloom.sinks.publishing import (
    IncompleteLoadError,
    extend_star,
    publish,
    publish_star,
    read_star,
)
from starloom.sinks.warehouse import Warehouse
from tests.support import Stopped, assert_rows_equal, make_df, with_write_failure

ITEMS_LOOKUP = LookupDimension("items", "item_id", (Field("item", width=5),))
SALES = StarSchema(
    "sales",
    (
        ITEMS_LOOKUP,
        Calendar("days", "day_id", "sold", date(2020, 1, 1), date(2020, 1, 3)),
    ),
)
NOTES_TABLE = Table(
    "notes", (ID_FIELD, Field("note", width=3), Field("size", "int")), keyed=True
)


def sales(spark, *items):
    return make_df(
        spark, [(item, date(2020, 1, 2)) for item in items], "item string, sold date"
    )


def read_sold_items(warehouse):
    return denormalize_star(SALES, read_star(warehouse, SALES)).select("item")


def test_replace_removes_batch_column_and_markers(spark, warehouse):
    warehouse.write_batch(
        NOTES_TABLE, make_df(spark, [(1, "a", 1)], NOTES_TABLE.ddl), "first"
    )
    warehouse.mark(NOTES_TABLE, "loaded", "first")
    warehouse.replace(
        Table(NOTES_TABLE.name, (Field("other"),)),
        make_df(spark, [("x",)], "other string"),
    )
    assert [
        row.asDict()
        for row in spark.read.parquet(warehouse.path(NOTES_TABLE)).collect()
    ] == [{"other": "x"}]
    assert warehouse.marks(NOTES_TABLE, "loaded") == set()


def test_sparse_table_write_avoids_small_files(spark, warehouse):
    stored_df = warehouse.store(
        replace(NOTES_TABLE, sparse=True), spark.range(0, 40, numPartitions=20)
    )
    assert (stored_df.count(), len(stored_df.inputFiles())) == (40, 1)


def test_replace_removes_earlier_batches_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse = Warehouse(session, str(tmp_path))
    for key, batch in enumerate(["old", "new"]):
        warehouse.replace(
            NOTES_TABLE, make_df(session, [(key, batch, 1)], NOTES_TABLE.ddl), batch
        )
    assert_rows_equal(warehouse.read(NOTES_TABLE), [(1, "new", 1)])


def test_unrelated_files_are_not_overwritten(spark, warehouse):
    unrelated_file = Path(warehouse.path(NOTES_TABLE)) / "letter.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        warehouse.replace(NOTES_TABLE, make_df(spark, [], NOTES_TABLE.ddl))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(unrelated_file))
    assert unrelated_file.read_text() == "keep me"


@pytest.mark.parametrize("name", ["", "..", "../up", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.path(name)


def test_partially_published_star_is_rejected_until_republished(spark, warehouse):
    publish_star(warehouse, SALES, sales(spark, "b"))
    with pytest.raises(Stopped):
        publish_star(
            with_write_failure(warehouse, SALES.table), SALES, sales(spark, "a", "c")
        )
    with pytest.raises(IncompleteLoadError):
        read_star(warehouse, SALES)
    with pytest.raises(IncompleteLoadError):
        extend_star(warehouse, SALES, sales(spark, "d"), "later")
    publish_star(warehouse, SALES, sales(spark, "a", "c"))
    assert_rows_equal(read_sold_items(warehouse), [("a",), ("c",)])


@pytest.mark.parametrize("session_name", ["spark", "large_scale"])
def test_failed_batch_retry_is_idempotent_and_preserves_keys(
    request, tmp_path, session_name
):
    session = request.getfixturevalue(session_name)
    warehouse = Warehouse(session, str(tmp_path))
    second_batch_df = sales(session, None, "z", "a", "m", "a")
    assert extend_star(warehouse, SALES, sales(session, "m", None), "first")
    with pytest.raises(Stopped):
        extend_star(
            with_write_failure(warehouse, SALES.table), SALES, second_batch_df, "second"
        )
    with pytest.raises(IncompleteLoadError, match="second"):
        extend_star(warehouse, SALES, sales(session, "q"), "third")
    assert extend_star(warehouse, SALES, second_batch_df, "second")
    assert not extend_star(warehouse, SALES, second_batch_df, "second")
    assert_rows_equal(
        warehouse.read(ITEMS_LOOKUP.table), [(1, None), (2, "m"), (3, "a"), (4, "z")]
    )
    assert_rows_equal(
        warehouse.read(SALES.table), [(item_id, 2) for item_id in (2, 1, 1, 4, 3, 2, 3)]
    )


def test_keyed_table_keeps_latest_row_after_replay_and_compaction(spark, warehouse):
    table = KeyedTable(warehouse, NOTES_TABLE, ["id"])
    upserts = [[(1, "a", 1), (2, "b", 1)], [(1, None, 2)], [(3, "c", 3)], [(2, "d", 4)]]
    assert table.read().collect() == []
    for version in (0, 1, 2, 2, 3):
        table.write(make_df(spark, upserts[version], NOTES_TABLE.ddl), version)
    warehouse.write_batch(
        NOTES_TABLE, make_df(spark, [(1, "cut", 9)], NOTES_TABLE.ddl), "4-4-0"
    )
    assert table.next_version() == 4
    assert_rows_equal(table.read(), [(1, None, 2), (2, "d", 4), (3, "c", 3)])
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "batch=0-3-0"
    }


def test_keyed_table_aggregates_replayed_version_once(spark, warehouse):
    table = KeyedTable(warehouse, NOTES_TABLE, ["id"], {"note": "min", "size": "sum"})
    for version in (0, 1, 2, 2, 3):
        table.write(
            make_df(spark, [(None, str(9 - version), 10**version)], NOTES_TABLE.ddl),
            version,
        )
    assert_rows_equal(table.read(), [(None, "6", 1111)])
    with pytest.raises(ValueError, match="lost its progress"):
        table.write(table.read(), 0)


def test_catalog_table_matches_columns_by_name_and_continues_id_sequence(spark):
    namespace = Namespace(spark)
    namespace.append(NOTES_TABLE, make_df(spark, [("2.9", 7)], "size string, id int"))
    assert (
        namespace.insert(NOTES_TABLE, make_df(spark, [("",), ("",)], "note string"))
        == 7
    )
    stored_df = namespace.query("SELECT * FROM {notes}", notes=NOTES_TABLE.name)
    assert_rows_equal(stored_df, [(7, None, 2), (8, "", None), (9, "", None)])
    with pytest.raises(ValueError, match="no columns named colour"):
        namespace.append(NOTES_TABLE, make_df(spark, [("red",)], "colour string"))
    namespace.overwrite(NOTES_TABLE.name, make_df(spark, [], "other date"))
    assert (
        namespace.read(NOTES_TABLE.name).dtypes,
        namespace.read(NOTES_TABLE.name).count(),
    ) == ([("other", "date")], 0)


def test_database_preserves_nulls_spaces_and_multibyte_characters(spark):
    database = Database.connect(spark)
    rows = [(1, None, 1), (2, "", None), (3, "a  ", 3), (4, "😀😀😀", 4)]
    for _ in range(2):
        assert database.replace(NOTES_TABLE, make_df(spark, rows, NOTES_TABLE.ddl)) == 4
    database.append(NOTES_TABLE, make_df(spark, rows[:1], NOTES_TABLE.ddl))
    assert_rows_equal(database.read(NOTES_TABLE.name, "id", 1, 3), rows + rows[:1])
    assert_rows_equal(
        database.query('SELECT "note" FROM notes WHERE "size" = 3'), [("a  ",)]
    )


def test_published_database_enforces_key_constraints_and_can_be_republished(spark):
    database = replace(Database.connect(spark), schema="star")
    for items in (["a"], ["b", None]):
        database.publish(build_star(sales(spark, *items), SALES))
    assert_rows_equal(database.query("SELECT * FROM star.items"), [(1, None), (2, "b")])
    assert_rows_equal(database.query("SELECT * FROM star.sales"), [(1, 2), (2, 2)])
    with pytest.raises(Exception, match="duplicate key"):
        database.append(
            ITEMS_LOOKUP.table, make_df(spark, [(1, "again")], ITEMS_LOOKUP.table.ddl)
        )
    with pytest.raises(Exception, match="foreign key"):
        database.append(SALES.table, make_df(spark, [(9, 2)], SALES.table.ddl))


@pytest.mark.parametrize(
    ("product", "columns"),
    [
        (
            "postgresql",
            '"id" BIGINT NOT NULL, "note" VARCHAR(3), "about" VARCHAR(5000), "prose" TEXT',
        ),
        (
            "sqlserver",
            '"id" BIGINT NOT NULL, "note" NVARCHAR(3), "about" NVARCHAR(MAX), "prose" NVARCHAR(MAX)',
        ),
        (
            "mysql",
            "`id` BIGINT NOT NULL, `note` VARCHAR(3), `about` VARCHAR(5000), `prose` LONGTEXT",
        ),
        (
            "derby",
            '"id" BIGINT NOT NULL, "note" VARCHAR(6), "about" VARCHAR(10000), "prose" CLOB',
        ),
    ],
)
def test_create_statement_maps_widths_to_dialect_specific_types(
    spark, product, columns
):
    table = Table(
        "notes", (*NOTES_TABLE.fields[:2], Field("about", width=5000), Field("prose"))
    )
    database = Database(spark, f"jdbc:{product}:shop", schema="star")
    assert database.create_statement(table) == f"CREATE TABLE star.notes ({columns})"


def test_database_load_is_retried_after_duplicate_insert(spark, monkeypatch):
    original_insert = Database._insert
    insert_counts = iter([2, 1])

    def insert_repeatedly(self, table, df):
        for _ in range(next(insert_counts)):
            original_insert(self, table, df)

    monkeypatch.setattr(Database, "_insert", insert_repeatedly)
    assert (
        Database.connect(spark).replace(
            NOTES_TABLE, make_df(spark, [(1, "a", 1)], NOTES_TABLE.ddl)
        )
        == 1
    )
    assert next(insert_counts, None) is None
