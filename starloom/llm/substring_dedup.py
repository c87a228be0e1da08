"""Exact substring deduplication using a distributed merge sort of a sparse suffix array.

Each text window selects an anchor (a minimizer) based only on its content, so identical windows select the same
offset and adjacent windows usually share an anchor. Only the suffixes at anchors, about one in forty, are sorted:

1. Each task buckets its suffixes by prefix, sorts them into one run per bucket, and front-codes the runs.
2. Spark shuffles the runs, and a loser tree merges each bucket, reusing longest common prefix (LCP) lengths.
   With very many buckets, the shuffle and merge repeat over several levels to keep runs long.
3. The LCP array of the merged records identifies the windows that have an earlier occurrence.

Records are deduplicated at every stage, so even a passage in a third of all documents shuffles one record per run.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from starloom.llm.arrays import (
    changes,
    concat_ranges,
    rebatch_by_bytes,
    splitmix64,
    utf8_bytes,
)
from starloom.llm.frames import (
    map_groups_in_arrow,
    map_partitions_in_arrow,
    shuffle_partitions,
    text_or_empty,
    with_kernel_columns,
)
from starloom.llm.suffix_runs import (
    RecordLayout,
    as_byte_matrix,
    as_sort_keys,
    common_prefix_lengths,
    merge_runs,
    take_records,
)
from starloom.operators.columns import unique_column_name
from starloom.operators.joins import salted_join

_VALID_WINDOW_SIZES = range(16, 1025)
_RUN_TEXT_BYTES, _SCAN_BYTES = 16 << 20, 1 << 16
_MAX_PENDING_RECORDS = 1 << 20
_MAX_RUN_RECORDS = 1 << 16
_BALANCE_SAMPLE = 1 / 16
_MAX_CROWDED_HEADS = 1 << 20
_SIGN_BIT = np.uint64(1 << 63)
_SPAN_DTYPE = np.dtype(
    [("doc", "u8"), ("variant", "i8"), ("start", "i8"), ("end", "i8")]
)
_RUNS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "spans": pa.binary()}
)
_RUNS_DDL = "bucket long, run binary, spans binary"
_SPANS_DDL = "doc long, variant long, start long, end long"


@dataclass(frozen=True)
class _SortConfig:
    """Sort settings shared by all tasks.

    ``crowded`` holds the hashes of hot anchor prefixes. To reduce skew, each window with such an anchor
    is shuffled as its own record and bucketed by a hash of the full window.
    """

    layout: RecordLayout
    fan_out: int
    crowded: np.ndarray

    def buckets(
        self, data: np.ndarray, starts: np.ndarray, is_singleton: np.ndarray, level: int
    ) -> np.ndarray:
        """Return the bucket of the suffix at each offset in ``starts`` for the given shuffle level."""
        digests = _digests(data, starts, self.layout.head)
        digests[is_singleton] = _digests(data, starts[is_singleton], self.layout.window)
        return (digests % self.fan_out**level).astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = 100, **sizes: int) -> DataFrame:
    """Remove from each text every sequence of ``window`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset; windows never cross document boundaries.
    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans``, the remaining ``kept_bytes``, and their decoded
    form ``kept_text``, which drops partially removed characters. ``sizes`` is passed to ``repeated_spans``.

    Returns one row per input row. Rows with the same id and text count as one document and are not deduplicated
    against each other. Other rows sharing an id are ordered by the CRC-32 of their text. Null ids sort last.
    """
    doc_col, variant_col, spans_col = (
        unique_column_name(docs, prefix) for prefix in ("doc", "variant", "found")
    )
    keyed_df = docs.withColumn(
        doc_col, coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    )
    # Checksums are incompressible, so only add them to suffix records when ids are not unique.
    has_unique_ids = keyed_df.groupBy(doc_col).count().filter("count > 1").isEmpty()
    keyed_df = keyed_df.withColumn(
        variant_col,
        (
            lit(0).cast("long")
            if has_unique_ids
            else crc32(text_or_empty().cast("binary"))
        ),
    )
    texts_df = keyed_df.select(doc_col, variant_col, text_or_empty()).toDF(
        "doc", "variant", "text"
    )
    spans_df = _maximal_spans(repeated_spans(texts_df, window, **sizes))
    joined_df = salted_join(
        keyed_df,
        spans_df.toDF(doc_col, variant_col, spans_col),
        [doc_col, variant_col],
        "left",
    )
    annotated_df = joined_df.withColumn(
        "removed_spans", coalesce(spans_col, array())
    ).drop(doc_col, variant_col, spans_col)
    deduped_df = with_kernel_columns(
        annotated_df,
        _remove_spans,
        "kept_bytes binary, kept_text string",
        spans=col("removed_spans"),
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduped_df.withColumns(
        {"n_bytes": n_bytes, "n_removed": n_bytes - octet_length("kept_bytes")}
    )


def repeated_spans(
    texts: DataFrame, window: int, bucket_bytes: int = 4 << 20, max_fan_out: int = 16384
) -> DataFrame:
    """Return byte ranges, possibly overlapping, that cover every window with an earlier occurrence.

    Each non-null ``text`` is keyed and ordered by ``doc`` and a 32-bit ``variant``. The result contains both keys,
    ``start`` and an exclusive ``end``. Each task merges the suffixes of about ``bucket_bytes`` of text and shuffles
    to at most ``max_fan_out`` downstream tasks.
    """
    if window not in _VALID_WINDOW_SIZES or bucket_bytes < 1 or max_fan_out < 2:
        raise ValueError(
            f"The window must be in {_VALID_WINDOW_SIZES}, a bucket hold a byte, and a task send at least two ways"
        )
    layout = RecordLayout(window)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(ceil(total_bytes / bucket_bytes), shuffle_partitions(texts), 2)
    num_levels = ceil(log(num_buckets, max_fan_out))
    records_per_bucket = 2 * total_bytes / num_buckets / layout.reach
    sort = _SortConfig(
        layout,
        ceil(num_buckets ** (1 / num_levels)),
        _crowded_heads(texts, layout, records_per_bucket / 2),
    )

    runs_df = map_partitions_in_arrow(
        texts, partial(_build_initial_runs, sort=sort), _RUNS_DDL
    )
    for level in range(2, num_levels + 1):
        # Before the last level a bucket is too large for one task, so salt it to spread the merge across tasks.
        salted_df = runs_df.withColumn(
            "lane", pmod(xxhash64("run"), lit(sort.fan_out ** (num_levels - level + 1)))
        )
        runs_df = map_groups_in_arrow(
            salted_df.groupBy("bucket", "lane"),
            _merge_and_rebucket_runs,
            _RUNS_DDL,
            sort=sort,
            level=level,
        )
    return map_groups_in_arrow(
        runs_df.groupBy("bucket"), _bucket_spans, _SPANS_DDL, layout=layout
    )


def _maximal_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document.

    Starts and ends are sorted independently; there is a gap wherever an end is less than the next start.
    """
    bounds = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    )
    return (
        spans.repartition("doc", "variant")
        .groupBy("doc", "variant")
        .agg(*bounds)
        .withColumn(
            "start",
            expr("filter(starts, (start, at) -> at = 0 OR start > ends[at - 1])"),
        )
        .withColumn(
            "end",
            expr(
                "filter(ends, (stop, at) -> at = size(ends) - 1 OR stop < starts[at + 1])"
            ),
        )
        .select("doc", "variant", arrays_zip("start", "end"))
    )


def _crowded_heads(
    texts: DataFrame, layout: RecordLayout, records: float
) -> np.ndarray:
    """Return the sorted hashes of hot anchor prefixes, those with an estimated record count above ``records``.

    Sampling is sufficient because the result affects only load balancing.
    """

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _RUN_TEXT_BYTES):
            data, offsets = _padded_bytes(batch, layout)
            for anchors, _, _ in _coalesce_blocks(
                _select_anchors(data, offsets, layout)
            ):
                prefix_hashes, counts = np.unique(
                    _digests(data, anchors, layout.head), return_counts=True
                )
                yield pa.record_batch(
                    {"head": prefix_hashes.view(np.int64), "records": counts}
                )

    counts_df = map_partitions_in_arrow(
        texts.sample(_BALANCE_SAMPLE, seed=0), count_prefixes, "head long, records long"
    )
    totals_df = counts_df.groupBy("head").agg(F.sum("records").alias("records"))
    hot_prefixes_df = totals_df.filter(
        col("records") > max(records * _BALANCE_SAMPLE, 1)
    ).orderBy(desc("records"))
    return np.sort(
        hot_prefixes_df.limit(_MAX_CROWDED_HEADS)
        .toArrow()["head"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], sort: _SortConfig
) -> Iterator[pa.RecordBatch]:
    layout = sort.layout
    for batch in rebatch_by_bytes(batches, _RUN_TEXT_BYTES):
        data, offsets = _padded_bytes(batch, layout)
        for anchor_block in _coalesce_blocks(
            _split_hot_anchors(data, block, sort)
            for block in _select_anchors(data, offsets, layout)
        ):
            runs, spans = [], []
            for bucket, indices in _group_by_bucket(
                sort.buckets(data, anchor_block[0], anchor_block[3] > 0, level=1)
            ):
                run = _build_records(
                    batch, data, offsets, anchor_block[:, indices], layout
                )
                run = take_records(run, np.argsort(as_sort_keys(as_byte_matrix(run))))
                run, duplicate_spans = _deduplicate_records(
                    run, common_prefix_lengths(as_byte_matrix(run)), layout
                )
                runs.append((bucket, layout.pack(run)))
                spans.append(duplicate_spans)
            yield from _runs_to_batches(runs, np.concatenate(spans))


def _build_records(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_block: np.ndarray,
    layout: RecordLayout,
) -> np.ndarray:
    anchors, first_start, last_start, is_singleton = anchor_block
    row_idx = np.searchsorted(offsets, anchors, "right") - 1
    records = np.empty(len(anchors), layout.dtype)
    records["before"], records["after"], records["alone"] = (
        anchors - first_start,
        last_start + layout.window - anchors,
        is_singleton,
    )
    records["doc"] = batch["doc"].to_numpy()[row_idx].view(np.uint64) ^ _SIGN_BIT
    records["variant"], records["anchor"] = (
        batch["variant"].to_numpy()[row_idx],
        anchors - offsets[row_idx],
    )
    segments = sliding_window_view(data, layout.reach + layout.window)[
        anchors - layout.reach
    ]
    suffix_mask, context_mask = layout.covered(records)
    records["context"] = segments[:, : layout.reach] * context_mask
    records["suffix"] = segments[:, layout.reach :] * suffix_mask
    return records


def _merge_and_rebucket_runs(runs: pa.Table, sort: _SortConfig, level: int) -> pa.Table:
    records, _, spans = _merge_and_deduplicate_runs(runs, sort.layout)
    starts = np.arange(len(records)) * records.itemsize
    groups = _group_by_bucket(
        sort.buckets(
            as_byte_matrix(records).ravel(), starts, records["alone"] > 0, level
        )
    )
    packed_runs = [
        (bucket, sort.layout.pack(take_records(records, indices)))
        for bucket, indices in groups
    ]
    return pa.Table.from_batches(_runs_to_batches(packed_runs, spans))


def _bucket_spans(runs: pa.Table, layout: RecordLayout) -> pa.Table:
    records, lcp, spans = _merge_and_deduplicate_runs(runs, layout)
    matches_previous = lcp >= layout.head
    is_candidate = matches_previous | np.append(matches_previous[1:], False)
    spans = np.concatenate(
        [
            spans,
            _repeated_windows(
                take_records(records, is_candidate), lcp[is_candidate], layout
            ),
        ]
    )
    return pa.table(
        {name: spans[name] for name in _SPAN_DTYPE.names}
        | {"doc": (spans["doc"] ^ _SIGN_BIT).view(np.int64)}
    )


def _merge_and_deduplicate_runs(
    runs: pa.Table, layout: RecordLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the runs and return the deduplicated records, their LCP array, and all duplicate spans found so far."""
    records, lcp, offsets = layout.unpack(runs["run"].to_pylist())
    order, lcp = merge_runs(as_byte_matrix(records), lcp, offsets)
    records = take_records(records, order)
    records, spans = _deduplicate_records(records, lcp, layout)
    upstream_spans = np.frombuffer(b"".join(runs["spans"].to_pylist()), _SPAN_DTYPE)
    return (
        records,
        lcp[lcp < layout.content_bytes],
        np.concatenate([upstream_spans, spans]),
    )


def _deduplicate_records(
    run: np.ndarray, lcp: np.ndarray, layout: RecordLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a sorted run by content. Return the earliest records and the spans of duplicates at other positions."""
    is_duplicate = lcp >= layout.content_bytes
    duplicates = take_records(run, is_duplicate & (lcp < run.itemsize))
    return take_records(run, ~is_duplicate), _build_spans(
        duplicates, duplicates["before"], duplicates["after"]
    )


def _repeated_windows(
    records: np.ndarray, lcp: np.ndarray, layout: RecordLayout
) -> np.ndarray:
    """For each sorted record, return the span of any windows that also occur in a record earlier in the corpus.

    Two windows at the same offset from their anchors are equal if their contexts match back to the window start
    and their suffixes match up to the window end. All windows of a record contain its anchor, so they form one span.
    """
    reversed_contexts = records["context"][:, ::-1]
    context_order = np.argsort(as_sort_keys(reversed_contexts))
    context_lcp = common_prefix_lengths(reversed_contexts[context_order])
    context_ranks = np.argsort(context_order)
    position_ranks = np.unique(
        as_sort_keys(as_byte_matrix(records)[:, layout.content_bytes :]),
        return_inverse=True,
    )[1]
    max_context_len = records["before"].astype(int)
    min_context_len = layout.window - records["after"].astype(int)
    before, after = np.zeros((2, len(records)), int)
    for context_len in range(layout.reach + 1):
        candidates = np.flatnonzero(
            (min_context_len <= context_len) & (context_len <= max_context_len)
        )
        suffix_groups = np.cumsum(lcp < layout.window - context_len)
        context_groups = np.cumsum(context_lcp < context_len)
        window_ids = np.unique(
            suffix_groups[candidates] << 32 | context_groups[context_ranks[candidates]],
            return_inverse=True,
        )[1]
        earliest_ranks = np.full(len(candidates), len(records))
        np.minimum.at(earliest_ranks, window_ids, position_ranks[candidates])
        duplicates = candidates[position_ranks[candidates] > earliest_ranks[window_ids]]
        before[duplicates], after[duplicates] = context_len, np.maximum(
            after[duplicates], layout.window - context_len
        )
    return _build_spans(records, before, after)[after > 0]


def _build_spans(
    records: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    anchors = records["anchor"].astype(np.int64)
    return np.rec.fromarrays(
        [records["doc"], records["variant"], anchors - before, anchors + after],
        _SPAN_DTYPE,
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans within each document."""
    spans = spans[np.lexsort((spans["start"], spans["variant"], spans["doc"]))]
    doc_offsets = np.cumsum(changes(spans["doc"]) | changes(spans["variant"])) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    is_new_span = doc_offsets + spans["start"] > np.append(0, running_max_end)[:-1]
    spans["end"][is_new_span] = (running_max_end - doc_offsets)[
        np.roll(is_new_span, -1)
    ]
    return spans[is_new_span]


def _runs_to_batches(
    runs: list[tuple[int, bytes]], spans: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run. Spans only pass through to the final stage, so they are split evenly across the rows."""
    for (bucket, run), span_chunk in zip(
        runs, np.array_split(_merge_spans(spans), len(runs)), strict=True
    ):
        yield pa.record_batch(
            [[bucket], [run], [span_chunk.tobytes()]], schema=_RUNS_SCHEMA
        )


def _padded_bytes(
    batch: pa.RecordBatch, layout: RecordLayout
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(batch["text"])
    return np.pad(data, (layout.reach, layout.window)), offsets + layout.reach


def _select_anchors(
    data: np.ndarray, offsets: np.ndarray, layout: RecordLayout
) -> Iterator[np.ndarray]:
    """Yield blocks of three rows: anchor offsets, and the start offsets of each anchor's first and last window.

    A window's anchor is the position within ``reach`` whose next eight bytes have the lowest hash (leftmost on ties).
    """
    words = _words(data)
    for start in range(offsets[0], offsets[-1], _SCAN_BYTES):
        num_windows = min(_SCAN_BYTES, offsets[-1] - start)
        minimizers = splitmix64(words[start : start + num_windows + layout.reach]) << 32
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while width <= layout.reach:
            stride = min(width, layout.reach + 1 - width)
            minimizers = np.minimum(minimizers[:-stride], minimizers[stride:])
            width = width + stride
        group_starts = np.flatnonzero(changes(minimizers))
        anchors = start + (minimizers[group_starts] & 0xFFFFFFFF).astype(np.int64)
        row_idx = np.searchsorted(offsets[:-1], anchors, "right") - 1
        first_start = np.maximum(start + group_starts, offsets[row_idx])
        last_start = np.minimum(
            start + np.append(group_starts[1:], num_windows) - 1,
            offsets[row_idx + 1] - layout.window,
        )
        yield np.stack([anchors, first_start, last_start])[:, first_start <= last_start]


def _split_hot_anchors(
    data: np.ndarray, anchor_block: np.ndarray, sort: _SortConfig
) -> np.ndarray:
    """Split hot anchors into one record per window, and add a fourth row that flags these singleton records."""
    is_hot = np.zeros(anchor_block.shape[1], bool)
    if len(sort.crowded):
        prefix_hashes = _digests(data, anchor_block[0], sort.layout.head)
        is_hot = (
            sort.crowded[np.searchsorted(sort.crowded, prefix_hashes, "right") - 1]
            == prefix_hashes
        )
    _, first_start, last_start = anchor_block[:, is_hot]
    starts = concat_ranges(first_start, last_start - first_start + 1)
    is_singleton = np.repeat([0, 1], [len(is_hot) - len(first_start), len(starts)])
    return np.vstack(
        [np.hstack([anchor_block[:, ~is_hot], [starts] * 3]), is_singleton]
    )


def _coalesce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate blocks column-wise, flushing at a size limit that bounds memory when every byte is an anchor."""
    pending, num_records = [], 0
    for block in blocks:
        pending.append(block)
        num_records += block.shape[1]
        if num_records >= _MAX_PENDING_RECORDS:
            yield np.hstack(pending)
            pending, num_records = [], 0
    if num_records:
        yield np.hstack(pending)


def _group_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each bucket with its record indices in ascending order, in chunks of at most ``_MAX_RUN_RECORDS``."""
    order = np.argsort(buckets, kind="stable")
    starts = np.union1d(
        np.flatnonzero(changes(buckets[order])),
        np.arange(0, len(order), _MAX_RUN_RECORDS),
    )
    return zip(
        buckets[order[starts]].tolist(), np.split(order, starts[1:]), strict=True
    )


def _words(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the 64-bit word starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _digests(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = _words(data)
    digests = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        digests = splitmix64(~digests + words[starts + offset])
    return digests


def _remove_spans(batch: pa.RecordBatch) -> dict:
    kept_bytes = []
    for text, spans in zip(
        batch["text"].cast(pa.binary()).to_pylist(),
        batch["spans"].to_pylist(),
        strict=True,
    ):
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        kept_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    return {
        "kept_bytes": kept_bytes,
        "kept_text": [value.decode(errors="ignore") for value in kept_bytes],
    }
