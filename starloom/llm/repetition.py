"""Quality filters for repetitive text, based on a word-level suffix array.

Suffixes with a common prefix form an interval of the suffix array, and the longest common prefix (LCP)
array gives each interval's depth. The deepest interval containing a suffix gives the longest repeat
starting at that position. Repeats that also cannot be extended to the left are maximal, and the union
of their spans is the repeated part of the text. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    changes,
    lengths_to_offsets,
    parent_indices,
    split_lines,
    split_words,
    segment_sums,
    count_codes,
)
from starloom.llm.frames import with_kernel_columns

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    longest_repeat long, repeat_fraction double, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Lengths are in words."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_repeat: int = 8
    max_repeat_fraction: float = 0.4
    max_longest_repeat: int = 200


def with_repetition_metrics(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag. Words are case-sensitive and split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters from ``#*$%&|<>``).
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs at least twice.
    - ``base_failed``: the text has too few words, or too many of them are in repeated trigrams.
    - ``longest_repeat``: length of the longest repeated word sequence; occurrences may overlap.
    - ``repeat_spans``: zero-based, half-open word ranges covered by repeats of at least ``min_repeat`` words.
    - ``repeat_fraction``: fraction of ``word_chars`` in those ranges.
    - ``kept``: not ``base_failed``, and ``repeat_fraction`` and ``longest_repeat`` are within their limits.

    Rows are evaluated independently, regardless of id. Null or empty text has all-zero metrics and is not kept.
    Texts are never truncated, so memory use is proportional to their length.
    """
    metrics = with_kernel_columns(
        docs, partial(_compute_metrics, min_repeat=limits.min_repeat), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_word_percent * n_words
    )
    fraction_exceeded = col("repeat_fraction") > limits.max_repeat_fraction
    length_exceeded = col("longest_repeat") > limits.max_longest_repeat
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | fraction_exceeded | length_exceeded),
        }
    )


def _compute_metrics(batch: pa.RecordBatch, min_repeat: int) -> dict:
    words = split_words(batch["text"])
    lines = split_lines(batch["text"])
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.offsets])
    starts, lengths = _maximal_repeats(words)
    longest = np.zeros(batch.num_rows, np.int64)
    np.maximum.at(longest, np.searchsorted(words.offsets, starts, "right") - 1, lengths)

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        long_enough = lengths >= min_length
        return _merge_spans(
            starts[long_enough], (starts + lengths)[long_enough], words.offsets
        )

    window_starts, window_ends, window_offsets = merge_repeats(_WINDOW_WORDS)
    span_starts, span_ends, span_offsets = merge_repeats(min_repeat)
    text_starts = words.offsets[parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.diff(lines.offsets)
        - np.diff(count_codes(lines.codes, lines.offsets)[2]),
        "n_repeat_words": segment_sums(window_ends - window_starts, window_offsets),
        "longest_repeat": longest,
        "repeat_fraction": segment_sums(
            char_offsets[span_ends] - char_offsets[span_starts], span_offsets
        )
        / np.maximum(word_chars, 1),
        "repeat_spans": to_list_array(spans, span_offsets),
    }


def _maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one.

    Both start and end positions are in ascending order.
    """
    # Prefix word codes with the text index so one suffix array covers the batch without matching across texts.
    suffix_array, lcp = _suffix_array(
        np.append(parent_indices(words.offsets) << 32 | words.codes, -1)
    )
    depths = np.empty_like(suffix_array)
    depths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero((depths > 0) & (depths >= np.append(0, depths[:-1])))
    return starts, depths[starts]


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor. The last symbol must be unique.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(order))
    ranks = np.empty(len(order), np.int32)
    lcp = np.zeros(len(order), np.int64)
    passes = []
    while True:
        is_group_start = changes(keys)
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        if is_group_start.all():
            break
        width = 1 << len(passes)
        passes.append((width, ranks.copy(), tied[~is_group_start].astype(np.int32)))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + width]
        key_order = np.argsort(keys)
        order[tied], keys = suffixes[key_order], keys[key_order]

    for width, ranks, indices in reversed(passes):
        prefix_lengths = lcp[indices]
        lcp[indices] += width * (
            ranks[order[indices - 1] + prefix_lengths]
            == ranks[order[indices] + prefix_lengths]
        )
    return order, lcp


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent within a text. Return starts, ends and per-text span offsets."""
    is_new_span = changes(np.searchsorted(offsets, starts, "right"))
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return (
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
        np.searchsorted(starts[is_new_span], offsets),
    )
