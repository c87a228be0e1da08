"""Shared streaming helpers for reading landing directories, starting queries and deduplicating rows."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starloom.sinks.keyed import KeyedTable
from starloom.sinks.warehouse import Warehouse
from starloom.storage import is_single_process

# State is unbounded without a watermark, so store it on disk in RocksDB rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory with an explicit schema. Missing columns are null."""
    options = {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def start_job(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` for each micro-batch.

    The query triggers every ``interval`` if given; otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _temporary_defaults(
        stream_df.sparkSession, _get_state_settings(stream_df.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings for this session.

    State partitions are never coalesced, so local mode uses one per core instead of Spark's default of 200.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        _ROCKSDB_STATE_SETTINGS | local_settings
        if is_single_process(spark)
        else _ROCKSDB_STATE_SETTINGS
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user hasn't configured, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. New keys are detected by batch timestamp, which is stable on replay.
    """
    timestamped_df = stream_df.selectExpr(
        *columns, "unix_micros(current_timestamp()) AS _arrived"
    )
    is_new = expr("min(_arrived) = max(_arrived) AS _is_new")
    return (
        timestamped_df.groupBy(*columns).agg(is_new).filter("_is_new").drop("_is_new")
    )


def make_totals_writer(totals_table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` callback that aggregates a batch by key and writes it as the table's next version."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.write(totals_table.summed(batch_df), batch_id)

    return write_batch
