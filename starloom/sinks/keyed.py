"""Keyed tables that support upserts without a full rewrite."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from starloom.functions.syntax import quoted
from starloom.model import Table
from starloom.operators.columns import conform_to_schema, union_labelled
from starloom.operators.ordered import first_per_key
from starloom.sinks.warehouse import Warehouse
from starloom.storage import exists, get_size_bytes

_WRITTEN_MARKER = "written"
_BUCKET_COLUMN = "key_bucket"
_MIN_SEGMENTS_TO_COMPACT = 4


class _Segment(NamedTuple):
    """Versions ``first`` to ``last`` merged into one batch and hash-partitioned into ``2 ** bits`` buckets."""

    first: int
    last: int
    bits: int = 0

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table that stores changes as versions numbered from 0.

    Reads return the latest row per key or, if ``totals`` is set, combine each column with the named SQL
    aggregate. Each version is written as a new segment. Segments are compacted only when the combined size of
    the newer ones reaches that of the oldest, so a row is rewritten only when its segment doubles and the
    number of active segments stays small. Segments are immutable, so an interrupted write cannot corrupt them.

    Segments larger than ``bucket_bytes`` are bucketed by key, so that small lookups read only a few files.
    """

    warehouse: Warehouse
    table: Table
    key: Sequence[str]
    totals: Mapping[str, str] | None = None
    bucket_bytes: int = 32 << 20

    def next_version(self) -> int:
        """Return the version number after the last committed one."""
        return max((segment.last for segment in self._segments()), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._fold(
            {segment: self._rows(segment) for segment in self._segments()}
        )

    def read_around(self, keys_df: DataFrame, fold: bool = True) -> DataFrame:
        """Return a superset of the current rows for the given keys, pruning buckets if there are few keys.

        If no key is ever written twice, pass ``fold=False`` to skip the merge and its shuffle.
        """
        segments = self._segments()
        max_bits = max((segment.bits for segment in segments), default=0)
        buckets_df = conform_to_schema(
            keys_df.select(*map(quoted, self.key)), self.table.fields
        ).select(self._bucket(max_bits))
        buckets = (
            [bucket for (bucket,) in buckets_df.distinct().collect()]
            if max_bits
            else [0]
        )
        if 2 * len(buckets) > 1 << max_bits:
            return self._fold(
                {segment: self._rows(segment) for segment in segments}, fold
            )
        # Without this filter, a segment with fewer buckets would return keys whose other versions were pruned.
        in_buckets = self._bucket(max_bits).isin(buckets)
        return self._fold(
            {
                segment: self._rows(segment, buckets).filter(in_buckets)
                for segment in segments
            },
            fold,
        )

    def write(self, changes_df: DataFrame, version: int) -> None:
        """Write changes, which must have at most one row per key. Replaying the last version leaves the data unchanged."""
        latest = self.next_version() - 1
        if version < latest:
            raise ValueError(
                f"{self.table.name} is at version {latest}, so a writer at {version} has lost its progress"
            )
        if version > latest:
            segment = _Segment(version, version)
            self.warehouse.write_batch(self.table, changes_df, segment.name)
            self.warehouse.mark(self.table, _WRITTEN_MARKER, segment.name)
        self._compact()

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments, which can be deleted once in-flight reads have finished."""
        inactive = self.warehouse.marks(self.table, _WRITTEN_MARKER) - {
            segment.name for segment in self._segments()
        }
        return [self.warehouse.path(self.table, name) for name in sorted(inactive)]

    def summed(self, df: DataFrame) -> DataFrame:
        """Aggregate rows by key using the functions in ``totals``."""
        aggregates = (
            expr(f"{agg_func}({quoted(name)})").alias(name)
            for name, agg_func in self.totals.items()
        )
        return df.groupBy(*self.key).agg(*aggregates)

    def _segments(self) -> list[_Segment]:
        """Return the active segments (those not superseded by another), oldest first."""
        written = (
            _Segment(*map(int, name.split("-")))
            for name in self.warehouse.marks(self.table, _WRITTEN_MARKER)
        )
        active: list[_Segment] = []
        for segment in sorted(
            written, key=lambda segment: (segment.first, -segment.last, -segment.bits)
        ):
            if not active or segment.last > active[-1].last:
                active.append(segment)
        return active

    def _compact(self) -> None:
        segments = self._segments()
        sizes = [
            get_size_bytes(self.warehouse.spark, self._path(segment))
            for segment in segments
        ]
        candidates = range(len(segments) - _MIN_SEGMENTS_TO_COMPACT + 1)
        start = next(
            (index for index in candidates if sizes[index] <= sum(sizes[index + 1 :])),
            None,
        )
        if start is None and (segments[-1].bits or sizes[-1] < self.bucket_bytes):
            return
        start = len(segments) - 1 if start is None else start
        bits = (sum(sizes[start:]) // self.bucket_bytes).bit_length()
        merged = _Segment(segments[start].first, segments[-1].last, bits)
        merged_df = self._fold(
            {segment: self._rows(segment) for segment in segments[start:]}
        )
        bucketed_df = merged_df.withColumn(
            _BUCKET_COLUMN, self._bucket(bits)
        ).repartition(_BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(
            self._path(merged), mode="overwrite"
        )
        self.warehouse.mark(self.table, _WRITTEN_MARKER, merged.name)

    def _bucket(self, bits: int) -> Column:
        return pmod(xxhash64(*map(quoted, self.key)), lit(1 << bits))

    def _path(self, segment: _Segment) -> str:
        return self.warehouse.path(self.table, segment.name)

    def _rows(
        self, segment: _Segment, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        spark, paths = self.warehouse.spark, [self._path(segment)]
        if segment.bits and buckets is not None:
            bucket_paths = {
                f"{paths[0]}/{_BUCKET_COLUMN}={bucket % (1 << segment.bits)}"
                for bucket in buckets
            }
            paths = [path for path in sorted(bucket_paths) if exists(spark, path)]
        return spark.read.schema(self.table.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _fold(
        self, segment_dfs: Mapping[_Segment, DataFrame], merge: bool = True
    ) -> DataFrame:
        if not segment_dfs:
            return self.warehouse.read_batches(self.table, [])
        df = union_labelled(
            {segment.last: segment_df for segment, segment_df in segment_dfs.items()},
            "_version",
        )
        if merge and len(segment_dfs) > 1:
            df = (
                self.summed(df)
                if self.totals
                else first_per_key(df, self.key, [desc("_version")])
            )
        return conform_to_schema(df, self.table.fields)
