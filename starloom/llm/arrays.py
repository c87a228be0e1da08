"""Flat NumPy views of Arrow string and list arrays, for code that runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        token_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, which holds one value per vocabulary entry, over the tokens of each text."""
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    tokens = pc.ascii_split_whitespace(texts)
    return _dictionary_encode(tokens, pc.greater(pc.binary_length(tokens.values), 0))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts into non-blank lines, encoding each line as a single token."""
    lines = pc.split_pattern(texts, "\n")
    return _dictionary_encode(
        lines, pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)), 0)
    )


def _dictionary_encode(
    tokens: pa.ListArray, keep_mask: pa.BooleanArray
) -> TokenizedTexts:
    encoded = tokens.values.filter(keep_mask).dictionary_encode()
    offsets = lengths_to_offsets(keep_mask.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def count_codes(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct codes, their counts, and the new offsets. Codes must be below 2**32."""
    keys, counts = np.unique(parent_indices(offsets) << 32 | codes, return_counts=True)
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into a flat array, including the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment defined by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings its ``text`` size to at least ``target_bytes``.

    This bounds task memory by the larger of the target size and a single text, regardless of Spark's batch size.
    """
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - pending_bytes
                    )
                ),
                batch.num_rows,
            )
            pending.append(batch[start:stop])
            pending_bytes = pending_bytes + offsets[stop] - offsets[start]
            start = stop
            if pending_bytes >= target_bytes:
                yield _flush_batches(pending)
                pending_bytes = 0
    if pending:
        yield _flush_batches(pending)
    # Python workers are reused, and memory retained by Arrow's allocator is unavailable to NumPy.
    pa.default_memory_pool().release_unused()


def _flush_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, freeing their memory before the result is processed."""
    combined = batches[0] if len(batches) == 1 else pa.concat_batches(batches)
    batches.clear()
    return combined
