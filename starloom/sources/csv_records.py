"""Parallel record boundary detection for CSV files whose quoted cells may contain line breaks.

A task reading from the middle of a file cannot know whether its first line starts inside quotes, so it
scans its lines speculatively under both initial states. A sequential pass over the per-split summaries
then resolves each split's actual initial state and record offset. Each split assembles its records
locally, and only records that span a boundary are shuffled.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_join, collect_list, sort_array, struct

from starloom.functions.syntax import literal
from starloom.operators.checkpoints import checkpoint
from starloom.sources.csv_text import Dialect

_MAX_RECORD_BYTES = 256 << 20
_INITIAL_QUOTE_STATES = (0, 1)
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_REJECTS_CORE_SETTINGS = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"

_Split = tuple[str, int]
_Batches = Iterator[pa.RecordBatch]


def read_records(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read ``record_no`` and raw ``record`` text from a file, or from a directory of part files in name order.

    Records are numbered from 1, skipping blank lines; each file's header is number 0. If a quote is never closed,
    the file's remaining lines are returned as separate rows that share one number and are flagged ``unclosed``.
    The result belongs to a separate session and rereads the files on every action, so materialize it.
    """
    lines_df = _read_lines(_create_fixed_split_session(spark), path, dialect)
    start_states = dict(
        _iter_split_start_states(sorted(_summarize_splits(lines_df).collect()))
    )
    if not start_states:
        raise ValueError(f"{path} has no header")
    fragments_df = _pieces(lines_df, start_states)
    # Checkpoint headers along with the partial records, so that querying them doesn't rescan the files.
    boundary_df = checkpoint(fragments_df.filter("record_no = 0 OR NOT whole"))
    complete_df = (
        fragments_df.filter("record_no > 0")
        .union(boundary_df)
        .filter("whole")
        .select("record_no", "unclosed", "text")
    )
    merged_text = array_join(
        sort_array(collect_list(struct("split", "place", "text")))["text"], "\n"
    )
    merged_df = (
        boundary_df.filter("NOT whole")
        .groupBy("file", "record_no", "unclosed")
        .agg(merged_text)
        .drop("file")
    )
    record_expr = (
        r"IF(endswith(text, '\r'), left(text, char_length(text) - 1), text) AS record"
    )
    return complete_df.union(merged_df).selectExpr("record_no", record_expr, "unclosed")


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings whose file splits stay stable as executors are added or removed."""
    session = spark.newSession()
    settings = spark.conf.getAll
    # A builder can set core configs, such as the checkpoint directory, on a running session. These must be copied too.
    settings.pop(_REJECTS_CORE_SETTINGS, None)
    session.conf.set(_REJECTS_CORE_SETTINGS, "false")
    parallelism = settings.get(
        "spark.sql.leafNodeDefaultParallelism",
        str(spark.sparkContext.defaultParallelism),
    )
    for name, value in (
        {_MIN_PARTITIONS_SETTING: parallelism} | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _read_lines(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read lines, flagging whether each ends in quotes if it starts outside (``opens``) or inside them (``stays_open``)."""
    closed_pattern = literal(dialect.closed_line_pattern)
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
        r"value IN ('', '\r') AS blank",
        f"""contains(value, '"') AND NOT value RLIKE {closed_pattern} AS opens""",
        f"""NOT (contains(value, '"') AND '"' || value RLIKE {closed_pattern}) AS stays_open""",
    )


def _make_task_helpers() -> tuple[Callable, Callable]:
    """Return the executor-side helpers. Nested functions are pickled by value, so executors don't need this package."""

    def slice_by_split(batches: _Batches) -> Iterator[tuple[_Split, pa.RecordBatch]]:
        """Slice batches at split boundaries and yield each slice with its split key."""
        for batch in batches:
            ends = {
                end
                for name in ("file", "split")
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(ends)]):
                yield (
                    batch["file"][start].as_py(),
                    batch["split"][start].as_py(),
                ), batch[start:end]

    def scan_quotes(
        batch: pa.RecordBatch, in_quotes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, for each line, whether a quote is open before it and after it, and whether it starts a record.

        A line either preserves the quote state, toggles it, or resets it to a fixed value. The state after any
        line is therefore determined by the last reset and the number of toggles since.
        """
        blank, opens, stays_open = (
            np.asarray(batch[name]) for name in ("blank", "opens", "stays_open")
        )
        toggles = np.cumsum(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(batch)), -1)
        )
        open_after = (
            np.where(last_reset < 0, in_quotes, opens[last_reset] - toggles[last_reset])
            + toggles
        ) % 2 == 1
        open_before = np.append(bool(in_quotes), open_after[:-1])
        return open_before, open_after, ~(blank | open_before)

    return slice_by_split, scan_quotes


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's line count and, per initial quote state, its final state and the number of records started."""
    slice_by_split, scan_quotes = _make_task_helpers()

    def summarize(batches: _Batches) -> _Batches:
        for _, slices in groupby(slice_by_split(batches), key=lambda item: item[0]):
            line_count = 0
            in_quotes = list(_INITIAL_QUOTE_STATES)
            started = [0 for _ in _INITIAL_QUOTE_STATES]
            for _, batch in slices:
                line_count += len(batch)
                for state in _INITIAL_QUOTE_STATES:
                    _, open_after, is_start = scan_quotes(batch, in_quotes[state])
                    in_quotes[state], started[state] = int(open_after[-1]), started[
                        state
                    ] + int(is_start.sum())
            split_key = {"file": batch["file"][:1], "split": batch["split"][:1]}
            yield pa.record_batch(
                split_key
                | {
                    "lines": [line_count],
                    "open_after": [in_quotes],
                    "started": [started],
                }
            )

    schema = "file string, split bigint, lines bigint, open_after array<bigint>, started array<bigint>"
    return lines_df.drop("line").mapInArrow(summarize, schema)


def _iter_split_start_states(summaries: Sequence[Row]) -> Iterator[tuple[_Split, dict]]:
    """Yield each split's initial quote state and record offsets, in file order."""
    record_offset = 0
    for file, file_summaries in groupby(summaries, key=lambda summary: summary.file):
        start_states, in_quotes, record_count, last_start = {}, 0, 0, None
        for summary in file_summaries:
            start_states[file, summary.split] = {
                "inside": in_quotes,
                "in_file": record_count,
                "lines": summary.lines,
            }
            last_start = summary.split if last_start is None else last_start
            if in_quotes and summary.split - last_start > _MAX_RECORD_BYTES:
                raise ValueError(
                    f"Record {record_count - 1} of {file} opens a quote that stays open implausibly long"
                )
            last_start = None if summary.started[in_quotes] else last_start
            in_quotes, record_count = (
                summary.open_after[in_quotes],
                record_count + summary.started[in_quotes],
            )
        file_state = {
            "in_earlier_files": record_offset,
            "unclosed_number": record_count if in_quotes else 0,
        }
        yield from (
            (split, state | file_state) for split, state in start_states.items()
        )
        record_offset += max(record_count - 1, 0)


def _pieces(lines_df: DataFrame, start_states: Mapping[_Split, dict]) -> DataFrame:
    """Assemble lines into record fragments within each batch of a split. ``whole`` flags complete records."""
    slice_by_split, scan_quotes = _make_task_helpers()
    broadcast_states = lines_df.sparkSession.sparkContext.broadcast(start_states)

    def assemble_fragments(batches: _Batches) -> _Batches:
        for (file, split), slices in groupby(
            slice_by_split(batches), key=lambda item: item[0]
        ):
            state = broadcast_states.value[file, split]
            offset = 0
            in_quotes = state["inside"]
            record_count = state["in_file"]
            for _, batch in slices:
                open_before, open_after, is_start = scan_quotes(batch, in_quotes)
                line_indices = np.flatnonzero(open_before | is_start)
                record_nos = record_count + np.cumsum(is_start)[line_indices]
                unclosed = record_nos == state["unclosed_number"]
                bounds = np.append(
                    np.flatnonzero((np.diff(record_nos, prepend=0) > 0) | unclosed),
                    len(line_indices),
                )
                first = bounds[:-1]
                last = bounds[1:] - 1
                lines = batch["line"].take(line_indices)
                yield pa.record_batch(
                    {
                        "file": pa.repeat(pa.scalar(file, lines.type), len(first)),
                        "split": np.full(len(first), split),
                        "place": offset + line_indices[first],
                        "record_no": np.where(
                            record_nos == 1,
                            0,
                            state["in_earlier_files"] + record_nos - 1,
                        )[first],
                        "unclosed": unclosed[first],
                        "whole": unclosed[first]
                        | ~(
                            open_before[line_indices[first]]
                            | open_after[line_indices[last]]
                        ),
                        "text": pc.binary_join(
                            pa.LargeListArray.from_arrays(bounds, lines),
                            pa.scalar("\n", lines.type),
                        ),
                    }
                )
                offset = offset + len(batch)
                in_quotes = int(open_after[-1])
                record_count = record_count + int(is_start.sum())
            if offset != state["lines"]:
                raise OSError(f"{file} changed while it was read")

    schema = "file string, split bigint, place bigint, record_no bigint, unclosed boolean, whole boolean, text string"
    return lines_df.mapInArrow(assemble_fragments, schema)
