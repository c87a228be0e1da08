"""Size-balanced sharding using histogram sort.

The splitter search uses only keys and sizes: each pass counts the exact bytes below a set of probe keys
and refines the probes wherever a splitter is not yet within tolerance. The rows are then shuffled once.
The same search divides shards into ranges of bounded size, so a shard can be much larger than a partition.
The exact row counts below the splitters provide row numbers without an extra pass.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starloom.llm.frames import long_array, shuffle_partitions, text_or_empty
from starloom.operators.checkpoints import checkpoint_as_parquet
from starloom.operators.columns import unique_column_name

_TEXT_BITS, _ID_BITS = 36, 24
_MOST_BITS_PER_PASS, _PROBES_PER_PASS = 6, 1 << 20
_RANGE_TOLERANCE = 0.25


class _SplitPoint(NamedTuple):
    """A sort key with the cumulative byte and row counts below it."""

    key: int
    bytes: int
    rows: int


class _Bin(NamedTuple):
    """The key range between two adjacent probes. ``divisible`` is false if all its rows have the same key."""

    low: _SplitPoint
    high: _SplitPoint
    divisible: bool


class _SplitTarget(NamedTuple):
    """The target cumulative byte count for a splitter, with a tolerance of ``slack`` bytes."""

    bytes: float
    slack: float


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.002,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1, so 1 for null text), ``shard`` and ``slot`` (position in the shard).

    ``shard`` and ``slot`` are zero-based. Rows are ordered by text hash and then id hash, so identical texts
    share a shard unless balancing requires splitting them. A shard deviates from the mean size by at most the
    fraction ``tolerance``, or else by one document and its duplicate rows, which stay together and each get
    their own slot. Null ids are treated like any other id. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative"
        )
    size = octet_length(text_or_empty()).cast("long") + 1
    key = _sort_key()
    keys = checkpoint_as_parquet(docs.select(key.alias("key"), size.alias("size")))
    total_bytes, n_rows = keys.agg(
        coalesce(F.sum("size"), lit(0)), F.count("*")
    ).first()
    ranges_per_shard = ceil(
        max(total_bytes / range_bytes, shuffle_partitions(docs)) / n_shards
    )
    step_bytes = total_bytes / (n_shards * ranges_per_shard)
    tolerances = [
        min(tolerance * ranges_per_shard / 2, _RANGE_TOLERANCE),
        *[_RANGE_TOLERANCE] * (ranges_per_shard - 1),
    ]
    targets = [
        _SplitTarget(i * step_bytes, tolerances[i % ranges_per_shard] * step_bytes)
        for i in range(1, n_shards * ranges_per_shard)
    ]
    root_bin = _Bin(
        _SplitPoint(0, 0, 0),
        _SplitPoint(1 << _TEXT_BITS + _ID_BITS, total_bytes, n_rows),
        n_rows > 1,
    )
    splits = [root_bin.low, *_find_splitters(keys, root_bin, targets)]

    slot_offsets = long_array(
        split.rows - splits[i - i % ranges_per_shard].rows
        for i, split in enumerate(splits)
    )
    range_col = unique_column_name(docs, "range")
    key_col = unique_column_name(docs, "key")
    keyed = docs.withColumns({"size": size, key_col: key})
    keyed = keyed.withColumn(
        range_col, _count_at_most([split.key for split in splits[1:]], col(key_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id", "size")
    )
    shard = expr(f"CAST({range_col} div {ranges_per_shard} AS int)")
    slot = get(slot_offsets, col(range_col)) + row_number - 1
    return keyed.withColumns({"shard": shard, "slot": slot}).drop(range_col, key_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard with files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )


def _find_splitters(
    keys: DataFrame, root_bin: _Bin, targets: Sequence[_SplitTarget]
) -> list[_SplitPoint]:
    """Return sorted split points, one per target: within its tolerance if possible, otherwise the nearest."""
    splits = []
    searches = [(target, root_bin) for target in targets]
    width = _TEXT_BITS + _ID_BITS
    while True:
        unresolved = []
        for target, bin_ in searches:
            nearest = (
                bin_.low
                if target.bytes - bin_.low.bytes <= bin_.high.bytes - target.bytes
                else bin_.high
            )
            if bin_.divisible and abs(nearest.bytes - target.bytes) > target.slack:
                unresolved.append((target, bin_))
            else:
                splits.append(nearest)
        if not unresolved:
            return sorted(splits)
        bins = {bin_ for _, bin_ in unresolved}
        bits = min(
            max((_PROBES_PER_PASS // len(bins)).bit_length() - 1, 1),
            _MOST_BITS_PER_PASS,
            width,
        )
        child_bins = _histogram(keys, bins, width, bits)
        searches = [
            (target, _find_bin(target, child_bins[bin_])) for target, bin_ in unresolved
        ]
        width -= bits


def _find_bin(target: _SplitTarget, bins: Sequence[_Bin]) -> _Bin:
    return bins[bisect_right(bins, target.bytes, key=lambda bin_: bin_.low.bytes) - 1]


def _histogram(
    keys: DataFrame, bins: set[_Bin], width: int, bits: int
) -> dict[_Bin, list[_Bin]]:
    """Split each bin of ``2 ** width`` keys into ``2 ** bits`` child bins, collecting only totals to the driver."""
    parents = {bin_.low.key >> width: bin_ for bin_ in bins}
    child_width = width - bits
    totals = (
        keys.filter(
            f"shiftright(key, {width}) IN ({', '.join(f'{prefix}L' for prefix in parents)})"
        )
        .groupBy(shiftright("key", child_width))
        .agg(F.sum("size"), F.count("*"), F.min("key") < F.max("key"))
    )
    child_bins: dict[_Bin, list[_Bin]] = defaultdict(list)
    for prefix, size, n_rows, divisible in sorted(totals.collect()):
        parent = parents[prefix >> bits]
        low = child_bins[parent][-1].high if child_bins[parent] else parent.low
        high = _SplitPoint(
            prefix + 1 << child_width, low.bytes + size, low.rows + n_rows
        )
        child_bins[parent].append(
            _Bin(low._replace(key=prefix << child_width), high, divisible)
        )
    return child_bins


def _count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than or equal to ``value``, using binary search."""
    values_array = long_array(sorted_values)
    strides = long_array(
        1 << bit for bit in reversed(range(len(sorted_values).bit_length()))
    ).cast("array<int>")

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(values_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)
