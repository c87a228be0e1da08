"""Sorted suffix runs: record layout, front coding for the shuffle, and k-way merging with a loser tree."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from starloom.llm.arrays import lengths_to_offsets

_NUMERIC_FIELDS = ("before", "after", "alone", "doc", "variant", "anchor")
_EXHAUSTED = -1
_ZSTD_LEVEL = 6


@dataclass(frozen=True)
class RecordLayout:
    """Binary record layout for a given window size. Sorting records bytewise is equivalent to sorting by field.

    A record stores the ``suffix`` at an ``anchor`` and the preceding ``context``. It represents the
    consecutive windows that share this anchor, so it stores only the ``before`` and ``after`` bytes that
    they cover, zero-padded. A record flagged ``alone`` represents only the window starting at its anchor.
    """

    window: int

    @property
    def head(self) -> int:
        """Anchor prefix length: the minimum number of bytes from an anchor to the end of its window."""
        return max(8, self.window // 5)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window - self.head

    @property
    def dtype(self) -> np.dtype:
        """Structured dtype of a record. ``doc`` and ``variant`` form the document's identifier and sort key."""
        numeric_fields = zip(
            _NUMERIC_FIELDS, (">u2", ">u2", "u1", ">u8", ">u4", ">u4"), strict=True
        )
        return np.dtype(
            [
                ("suffix", "u1", self.window),
                ("context", "u1", self.reach),
                *numeric_fields,
            ]
        )

    @property
    def content_bytes(self) -> int:
        """Number of leading bytes that encode a record's content. The remaining bytes encode its position."""
        return self.dtype.fields["doc"][1]

    def covered(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return suffix and context masks that are true for text bytes and false for padding."""
        before, after = (
            records[name].astype(np.int16)[:, None] for name in ("before", "after")
        )
        columns = np.arange(self.window, dtype=np.int16)
        return columns < after, columns[: self.reach] >= self.reach - before

    def pack(self, run: np.ndarray) -> bytes:
        """Front-code and compress a sorted run, omitting the prefix that each suffix shares with its predecessor."""
        lcp = common_prefix_lengths(as_byte_matrix(run))
        suffix_mask, context_mask = self.covered(run)
        unshared_mask = suffix_mask & (
            np.arange(self.window, dtype=np.int16) >= lcp[:, None]
        )
        numeric_bytes = np.hstack(
            [as_byte_matrix(lcp), as_byte_matrix(run)[:, self.window + self.reach :]]
        )
        text = np.hstack([run["context"], run["suffix"]])[
            np.hstack([context_mask, unshared_mask])
        ]
        return len(run).to_bytes(4) + zstandard.compress(
            numeric_bytes.T.tobytes() + text.tobytes(), _ZSTD_LEVEL
        )

    def unpack(
        self, packed_runs: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode runs into concatenated records, their longest common prefix (LCP) array, and the run offsets."""
        offsets = lengths_to_offsets(
            [int.from_bytes(packed[:4]) for packed in packed_runs]
        )
        records = np.zeros(offsets[-1], self.dtype)
        lcp = np.zeros(offsets[-1], np.int16)
        for packed, start, end in zip(packed_runs, offsets, offsets[1:], strict=False):
            self._fill(
                records[start:end],
                lcp[start:end],
                np.frombuffer(zstandard.decompress(packed[4:]), np.uint8),
            )
        return records, lcp, offsets

    def _fill(self, run: np.ndarray, lcp: np.ndarray, data: np.ndarray) -> None:
        text = np.zeros((len(run), self.reach + self.window), np.uint8)
        numeric_bytes, text_bytes = np.split(
            data, [len(run) * (lcp.itemsize + run.itemsize - text.shape[1])]
        )
        numeric_bytes = numeric_bytes.reshape(-1, len(run)).T
        as_byte_matrix(lcp)[:], as_byte_matrix(run)[:, text.shape[1] :] = np.hsplit(
            numeric_bytes, [lcp.itemsize]
        )
        suffix_mask, context_mask = self.covered(run)
        text[
            np.hstack(
                [
                    context_mask,
                    suffix_mask
                    & (np.arange(self.window, dtype=np.int16) >= lcp[:, None]),
                ]
            )
        ] = text_bytes
        context, suffix = np.hsplit(text, [self.reach])
        # Forward-fill each omitted byte from the nearest preceding suffix that stores that column.
        columns, rows = np.nonzero(
            np.arange(min(lcp.max(), self.window), dtype=np.int16)[:, None] < lcp
        )
        is_consecutive = np.append(False, np.diff(rows) == 1)[: len(rows)]
        source_rows = (
            rows[
                np.maximum.accumulate(np.where(is_consecutive, 0, np.arange(len(rows))))
            ]
            - 1
        )
        suffix[rows, columns] = suffix[source_rows, columns]
        run["context"], run["suffix"] = context, suffix


def as_byte_matrix(records: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the records as a byte matrix."""
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def as_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Convert a byte matrix to one fixed-width sort key per row."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def take_records(records: np.ndarray, indexer: np.ndarray) -> np.ndarray:
    """Return ``records[indexer]`` by copying whole rows, which is several times faster than copying field by field."""
    return as_byte_matrix(records)[indexer].view(records.dtype).ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and its predecessor, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.int16)


def merge_runs(
    rows: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted, non-empty runs and return the row indices in merged order and the resulting LCP array.

    The loser tree uses offset-value coding: each entry encodes its LCP with the row it last lost to, and its
    next byte. All entries on the winner's path, and the winner's successor, are coded relative to that winner,
    so the higher code wins without a row comparison. Bytes are compared only on ties, and only past the known prefix.
    """
    num_rows, width = rows.shape
    data = rows.reshape(-1).data
    next_bytes = rows[np.arange(num_rows), np.minimum(lcp, width - 1)]
    codes = lcp.astype(np.int64) << 8 | np.where(lcp < width, 255 - next_bytes, 0)

    def break_tie(left: int, right: int, prefix_len: int) -> tuple[int, int, int]:
        """Compare two rows with equal codes and return the winner, the loser, and the loser's new code."""
        left_offset = left * width
        right_offset = right * width
        for column in range(prefix_len + 1, width):
            left_byte = data[left_offset + column]
            right_byte = data[right_offset + column]
            if left_byte < right_byte:
                return left, right, column << 8 | 255 - right_byte
            if left_byte > right_byte:
                return right, left, column << 8 | 255 - left_byte
        return left, right, width << 8

    num_runs = len(offsets) - 1
    losers = [0] * num_runs
    loser_codes = [_EXHAUSTED] * num_runs
    winners = [(_EXHAUSTED, 0)] * num_runs + list(
        zip(codes[offsets[:-1]].tolist(), offsets[:-1].tolist(), strict=True)
    )
    for node in reversed(range(1, num_runs)):
        (loser_codes[node], losers[node]), (code, row) = sorted(
            winners[2 * node : 2 * node + 2]
        )
        if code == loser_codes[node]:
            row, losers[node], loser_codes[node] = break_tie(
                row, losers[node], code >> 8
            )
        winners[node] = code, row

    codes[offsets[:-1]] = _EXHAUSTED
    next_codes = np.roll(codes, -1).data
    parents = np.repeat(np.arange(num_runs, 2 * num_runs) >> 1, np.diff(offsets)).data
    order, winning_codes = [], []
    code, row = winners[1]
    while code != _EXHAUSTED:
        order.append(row)
        winning_codes.append(code)
        node = parents[row]
        code = next_codes[row]
        row = row + 1
        while node:
            node_code = loser_codes[node]
            if node_code > code:
                losers[node], loser_codes[node], row, code = (
                    row,
                    code,
                    losers[node],
                    node_code,
                )
            elif node_code == code != _EXHAUSTED:
                row, losers[node], loser_codes[node] = break_tie(
                    row, losers[node], code >> 8
                )
            node >>= 1
    return np.array(order), np.array(winning_codes) >> 8
