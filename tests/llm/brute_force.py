"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import ascii_lower, split_words
from tests.support import linked_groups


def _find_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def _repeated_ngram_mask(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    mask = np.zeros(len(words), bool)
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            mask[start : start + size] = True
    return mask


def compute_repetition_metrics(text, min_repeat):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest, repeated_hashes = 0, dict.fromkeys(range(len(words)), 0)
    while True:
        extended_hashes = {
            start: hash((ngram_hash, words[start + longest]))
            for start, ngram_hash in repeated_hashes.items()
            if start + longest < len(words)
        }
        counts = Counter(extended_hashes.values())
        if not (
            repeated_hashes := {
                start: ngram_hash
                for start, ngram_hash in extended_hashes.items()
                if counts[ngram_hash] > 1
            }
        ):
            break
        longest += 1
    repeat_mask = _repeated_ngram_mask(words, min_repeat)
    word_lengths = np.array([len(word) for word in words], int)
    return {
        "n_words": len(words),
        "word_chars": word_lengths.sum(),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated_ngram_mask(words, 3).sum(),
        "longest_repeat": longest,
        "repeat_fraction": pytest.approx(
            word_lengths[repeat_mask].sum() / max(word_lengths.sum(), 1)
        ),
        "repeat_spans": _find_spans(repeat_mask),
    }


def compute_substring_removals(documents, window_size):
    """Map each (doc_id, text) to its size in bytes, removed byte count, removed spans and remaining bytes."""
    seen, removals = set(), {}
    for doc_id, text in sorted(
        set(documents),
        key=lambda doc: (doc[0] is None, doc[0], zlib.crc32(doc[1].encode())),
    ):
        data = text.encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        removals[doc_id, text] = (
            len(data),
            removed.sum(),
            _find_spans(removed),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return removals


def compute_jaccard_groups(rows, threshold_percent=80, shingle_size=5):
    """Group rows of (doc_id, text, ...) into connected components by pairwise Jaccard similarity.

    Return a Counter of (doc_id, shingle count, lowest ID in the component, edge count) tuples.
    """
    tokenized_docs = [split_words(ascii_lower(text)) for _, text, *_ in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]

    def is_similar(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        return (
            left
            and 100 * min_size >= threshold_percent * max_size
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    degrees, component_ids = Counter(node for edge in edges for node in edge), {}
    for component in linked_groups(range(len(rows)), edges):
        component_ids |= dict.fromkeys(
            component, min({rows[node][0] for node in component} - {None}, default=None)
        )
    return Counter(
        (row[0], len(shingle_sets[index]), component_ids[index], degrees[index])
        for index, row in enumerate(rows)
    )


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
