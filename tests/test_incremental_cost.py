"""Check that small incremental updates to large tables keep I/O low, regardless of the number of prior updates."""

from pathlib import Path

from pyspark.sql.functions import col, when

from starloom.model import ID_FIELD, Field, LookupDimension, StarSchema, Table
from starloom.plans.rentals.scrapes import current_listings, merge_scrape
from starloom.plans.rentals.staging import staged_listings
from starloom.sinks.keyed import KeyedTable
from starloom.sinks.publishing import extend_star, publish_star
from tests.support import assert_rows_equal, make_df

BATCH_COUNT = 40
COUNTS_TABLE = Table("counts", (ID_FIELD, Field("note"), Field("seen", "bigint")))
AGGREGATIONS = {"note": "max", "seen": "sum"}


def total_parquet_bytes(warehouse):
    return sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))


def make_counts_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS note", "1L AS seen"
    )


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    table = KeyedTable(warehouse, COUNTS_TABLE, ["id"], AGGREGATIONS)
    table.write(make_counts_df(spark, 0, 50_000), 0)
    base_bytes = total_parquet_bytes(warehouse)
    for version in range(1, BATCH_COUNT + 1):
        bytes_before = total_parquet_bytes(warehouse)
        table.write(make_counts_df(spark, version, version + 3), version)
        assert total_parquet_bytes(warehouse) - bytes_before < base_bytes / 100
        assert len(table.read().inputFiles()) <= 8
    assert tuple(table.read().selectExpr("count(*)", "sum(seen)").first()) == (
        50_000,
        50_000 + 3 * BATCH_COUNT,
    )
    active_files = " ".join(table.read().inputFiles())
    assert len(table.superseded()) > BATCH_COUNT / 2 and not any(
        f"{path}/" in active_files for path in table.superseded()
    )


def test_key_lookup_prunes_buckets(spark, warehouse):
    table = KeyedTable(
        warehouse, COUNTS_TABLE, ["id"], AGGREGATIONS, bucket_bytes=30_000
    )
    for version, end in enumerate((20_000, 2000, 50)):
        table.write(make_counts_df(spark, 0, end), version)
    pruned_df = table.read_around(make_df(spark, [(7,), (1500,), (19_999,)], "id int"))
    assert len(pruned_df.inputFiles()) <= 7 < len(table.read().inputFiles()) / 4
    assert_rows_equal(
        pruned_df.filter("id IN (7, 1500, 19999)").select("id", "seen"),
        [(7, 3), (1500, 2), (19_999, 1)],
    )
    assert pruned_df.exceptAll(table.read()).isEmpty()


def test_incremental_loads_read_few_index_files_and_skip_empty_batches(
    spark, warehouse, monkeypatch
):
    notes_dim = LookupDimension("notes", "note_id", (Field("note"),), large=True)
    sizes_dim = LookupDimension("sizes", "size_id", (Field("seen", "bigint"),))
    star = StarSchema("sightings", (notes_dim, sizes_dim))
    file_counts = []
    read_around = KeyedTable.read_around

    def read_around_spy(*args, **kwargs):
        df = read_around(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(KeyedTable, "read_around", read_around_spy)
    publish_star(warehouse, star, make_counts_df(spark, 0, 20_000))
    base_bytes = total_parquet_bytes(warehouse)
    for batch_id in range(BATCH_COUNT):
        bytes_before = total_parquet_bytes(warehouse)
        extend_star(
            warehouse,
            star,
            make_counts_df(spark, 19_998 + batch_id, 20_001 + batch_id),
            f"part-{batch_id}",
        )
        assert (
            batch_id == 0
            or total_parquet_bytes(warehouse) - bytes_before < base_bytes / 50
        )
    assert max(file_counts) <= 8 and warehouse.batches(sizes_dim.table) == {"full"}
    stats_df = warehouse.read(notes_dim.table).selectExpr(
        "count(*)", "count(DISTINCT note)", "count(DISTINCT id)", "max(id)"
    )
    assert set(stats_df.first()) == {20_000 + BATCH_COUNT}


def test_merge_is_idempotent_and_writes_only_changed_rows(spark, warehouse, dirty_dir):
    target = current_listings(warehouse)
    scrape_df = staged_listings(spark, dirty_dir)
    merge_scrape(target, scrape_df)
    listing_count = target.read().count()
    merge_scrape(target, scrape_df.repartition(3))
    assert target.next_version() == 1
    changed_id = scrape_df.selectExpr("max(id)").first()[0]
    merge_scrape(
        target,
        scrape_df.withColumn(
            "name", when(col("id") == changed_id, "renamed").otherwise(col("name"))
        ),
    )
    assert warehouse.read(target.table).count() == listing_count + 1
