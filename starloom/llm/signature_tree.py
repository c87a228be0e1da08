"""Signature trees for finding similar sets within one bounded tile of a similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import parent_indices

_FAN_OUT = 4
_WORDS_PER_BATCH = 1 << 18


class _Level(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its sets' token bitmaps and their min and max sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self, strict=True)
            )
        )


def similar_pairs(
    tokens: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``left`` and ``right`` sets with Jaccard similarity of at least ``threshold``.

    Each set must be a non-empty list of tokens in ascending order. If ``right`` is None, ``left`` is self-joined.
    Both trees are traversed together, and a node pair is pruned when the upper bound on its overlap, derived from
    bitmaps and set sizes, is too low. Each shared token has its own bit, so the bound is exact at the leaves.
    """
    bitmaps = shared_bitmaps(tokens, offsets)
    sizes = np.diff(offsets)
    is_self_join = right is None
    # Similar sets tend to have the same minimum token, so sorting by it keeps the node bitmaps sparse.
    sides = [
        side[np.lexsort((sizes[side], tokens[offsets[side]]))]
        for side in (left, left if is_self_join else right)
    ]
    levels = [[_Level(bitmaps[side], sizes[side], sizes[side]) for side in sides]]
    while max(len(level.bitmaps) for level in levels[-1]) > _FAN_OUT:
        levels.append([level.parents() for level in levels[-1]])

    left_idx = right_idx = np.zeros(1, np.int64)
    left_children, right_children = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    for left_level, right_level in reversed(levels):
        left_idx = np.add.outer(left_idx * _FAN_OUT, left_children).ravel()
        right_idx = np.add.outer(right_idx * _FAN_OUT, right_children).ravel()
        is_valid = (
            (left_idx < len(left_level.bitmaps))
            & (right_idx < len(right_level.bitmaps))
            & ((left_idx <= right_idx) | (not is_self_join))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = _may_reach_threshold(
            left_level, right_level, left_idx, right_idx, threshold
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    left_idx = sides[0][left_idx]
    right_idx = sides[1][right_idx]
    return left_idx[left_idx != right_idx], right_idx[left_idx != right_idx]


def shared_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, with one bit per token that occurs in multiple sets."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    token_mask = is_shared[codes]
    bit_idx = (np.cumsum(is_shared) - 1)[codes[token_mask]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    word_idx = parent_indices(offsets)[token_mask] * bitmaps.shape[1] + bit_idx // 64
    np.add.at(
        bitmaps.reshape(-1), word_idx, np.uint64(1) << (bit_idx % 64).astype(np.uint64)
    )
    return bitmaps


def count_common_bits(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Count the bits set in both bitmaps of each indexed pair."""
    counts = np.zeros(len(left_idx), np.int64)
    for chunk in _slices(len(left_idx), _WORDS_PER_BATCH // left.shape[1] + 1):
        counts[chunk] = np.bitwise_count(
            left[left_idx[chunk]] & right[right_idx[chunk]]
        ).sum(axis=1)
    return counts


def _may_reach_threshold(
    left: _Level,
    right: _Level,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    overlap = np.minimum(left.largest[left_idx], right.largest[right_idx])
    overlap = np.minimum(
        overlap, count_common_bits(left.bitmaps, right.bitmaps, left_idx, right_idx)
    )
    union = (
        np.maximum(left.smallest[left_idx], overlap)
        + np.maximum(right.smallest[right_idx], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))
