"""Check that file loads avoid redundant shuffles and writes. All data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from starloom.model import Field, LookupDimension, StarSchema
from starloom.operators import joins
from starloom.operators.sorting import sort_packed
from starloom.sinks.publishing import publish_deliveries
from starloom.sinks.warehouse import Warehouse
from starloom.sources.csv_files import read_csv
from starloom.sources.csv_records import read_records
from starloom.sources.csv_text import Dialect
from starloom.storage import get_shared_folder
from tests.support import assert_rows_equal


def write_notes_file(folder, count):
    path = folder / "notes.csv"
    path.write_text(
        "key,note\n" + "".join(f'{key},"a\n\nb"\n\n\n\n' for key in range(count))
    )
    return str(path)


def test_records_are_materialized_once_regardless_of_arrow_batch_boundaries(
    spark, tmp_path
):
    session = spark.newSession()
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    existing_markers = set(scratch_dir.glob("*/_SUCCESS"))
    df = read_csv(session, write_notes_file(tmp_path, 50), Dialect())
    assert_rows_equal(
        df, [(key + 1, str(key), "a\n\nb", None, None) for key in range(50)]
    )
    assert len(set(scratch_dir.glob("*/_SUCCESS")) - existing_markers) == 1


def test_file_splits_are_stable_when_parallelism_changes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    records_df = read_records(session, write_notes_file(tmp_path, 50), Dialect())
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
    assert_rows_equal(
        records_df.filter("record_no > 0"),
        [(key + 1, f'{key},"a\n\nb"', False) for key in range(50)],
    )


def test_read_records_inherits_session_config(spark, tmp_path):
    settings = {
        "spark.checkpoint.dir": str(tmp_path / "shared"),
        "spark.starloom.taskBytes": "4096",
    }
    session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, settings
    )
    records_df = read_records(session, write_notes_file(tmp_path, 5), Dialect())
    assert_rows_equal(
        records_df.filter("record_no > 0"),
        [(key + 1, f'{key},"a\n\nb"', False) for key in range(5)],
    )
    assert {
        name: records_df.sparkSession.conf.get(name) for name in settings
    } == settings


def test_large_dimension_is_shuffled_once_across_deliveries(
    large_scale, tmp_path, monkeypatch
):
    join_calls, salted_join = [], joins.salted_join
    monkeypatch.setattr(
        joins, "salted_join", lambda *args: join_calls.append(1) or salted_join(*args)
    )
    star = StarSchema(
        "sightings",
        (LookupDimension("sizes", "size_id", (Field("seen", "bigint"),), large=True),),
    )
    warehouse = Warehouse(large_scale, str(tmp_path))
    sizes = {"first": 3, "empty": 0, "last": 5}
    publish_deliveries(
        warehouse,
        star,
        {name: large_scale.range(size).toDF("seen") for name, size in sizes.items()},
    )
    assert len(join_calls) == 1
    for name, size in sizes.items():
        assert_rows_equal(
            warehouse.read_batches(star.table, [name]), [(i + 1,) for i in range(size)]
        )


def test_sort_packed_matches_order_by(spark):
    position_expr = "IF(id = 7, NULL, xxhash64(id)) AS position"
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        position_expr, "IF(id % 5 = 0, NULL, hex(id)) AS note"
    )
    assert (
        sort_packed(df, "position", part_rows=200).collect()
        == df.orderBy("position").collect()
    )
    assert sort_packed(df.filter("note = 'none'"), "position").collect() == []
