"""Executor-side helpers for computing 64-bit hashes of word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
    starts = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for i in range(shingle_words):
        hashes = splitmix64(hashes + padded[i : i + len(hashes)])

    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    sort_segments(shingles, offsets)
    is_distinct = changes(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort ``values`` in place within each segment defined by ``offsets``."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
