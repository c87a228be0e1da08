"""Sorting for wide rows of repetitive text, which are several times smaller in a columnar format."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starloom.functions.syntax import quoted

_BATCHES_PER_PACK = 20


def sort_packed(df: DataFrame, sort_col: str, part_rows: int = 250_000) -> DataFrame:
    """Sort by a unique numeric column like ``orderBy``, but shuffle the rows as compressed Parquet buffers.

    Each task sorts about ``part_rows`` rows. The input may be in any order and is read several times.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / part_rows),
    )
    bounds = df.approxQuantile(
        quoted(sort_col),
        [(i + 1) / num_partitions for i in range(num_partitions)],
        0.1 / num_partitions,
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_PACK)):
            table = pa.Table.from_batches(chunk)
            partition_ids = np.searchsorted(
                bounds, np.nan_to_num(table[sort_col].to_numpy(), nan=-np.inf)
            )
            table = table.take(np.argsort(partition_ids, kind="stable"))
            start = 0
            for partition_id, count in zip(
                *np.unique(partition_ids, return_counts=True), strict=True
            ):
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    table.slice(start, count),
                    buffer,
                    compression="zstd",
                    write_statistics=False,
                )
                yield pa.record_batch(
                    {"part": [partition_id], "packed": [buffer.getvalue().to_pybytes()]}
                )
                start += count

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["packed"]:
                yield from pq.ParquetFile(payload.as_buffer()).iter_batches(
                    use_threads=False
                )

    partitioned = df.mapInArrow(
        serialize_batches, "part bigint, packed binary"
    ).repartitionByRange(num_partitions, "part")
    return partitioned.mapInArrow(deserialize_batches, df.schema).sortWithinPartitions(
        quoted(sort_col)
    )
