"""Document quality classifier using a factorization machine over hashed words, text statistics and metadata.

Feature extraction and scoring run in the tasks that read the texts, so scoring requires no shuffle.
The model has a fixed size and is trained on a bounded sample of the labelled rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from starloom.functions.syntax import quoted
from starloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_lines,
    split_words,
    segment_sums,
    count_codes,
    utf8_bytes,
)
from starloom.llm.factorization_machine import FactorizationMachine, SparseRows
from starloom.llm.frames import text_or_empty, with_kernel_columns
from starloom.operators.checkpoints import checkpoint_with_metric
from starloom.operators.columns import unique_column_name

# Each class yields one statistic: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"#*$%&@^~=+",
    b"|<>{}[]/\\_",
    bytes(range(128, 256)),
)
_SIZES, _SHARES = 3, 5 + len(_BYTE_CLASSES)
_BANDS = 32
_METADATA_BUCKETS = 1024
# Feature value for a bin or category, scaled so that together they carry about as much weight as a row's words.
_CATEGORY = 0.25

# Feature layout: bias term, ratios, bins for all statistics, metadata, words.
_FIRST_BAND = 1 + _SHARES
_FIRST_METADATA = _FIRST_BAND + (_SIZES + _SHARES) * _BANDS
_FIRST_WORD = _FIRST_METADATA + _METADATA_BUCKETS


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings. Each row is represented by:

    - Lowercased words, hashed into ``word_buckets`` and weighted by the square root of their relative frequency.
    - Structural statistics, each interpolated between the two nearest log-scale bins. The square roots of
      ratios are also included directly, which helps the model extrapolate from few examples.
    - A hashed categorical feature for each ``metadata`` column. Null is treated as its own category.
    """

    word_buckets: int = 1 << 15
    metadata: Sequence[str] = ()

    def of(self, batch: pa.RecordBatch) -> SparseRows:
        """Extract sparse feature rows from a batch with ``text`` and ``metadata`` columns."""
        words = split_words(pc.ascii_lower(batch["text"]))
        hashed = (words.hashes() % self.word_buckets).astype(np.int64)
        buckets, counts, offsets = count_codes(hashed[words.codes], words.offsets)
        term_freqs = counts / np.diff(words.offsets)[parent_indices(offsets)]

        structural_ids, values = _structural_features(
            _text_statistics(batch["text"], words, counts, offsets)
        )
        metadata = (
            batch["metadata"]
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, len(self.metadata))
        )
        fixed_ids = np.hstack([structural_ids, metadata])
        values = np.hstack([values, np.full(metadata.shape, _CATEGORY)])
        row_starts = np.repeat(offsets[:-1], fixed_ids.shape[1])
        return SparseRows(
            np.insert(buckets + _FIRST_WORD, row_starts, fixed_ids.ravel()).astype(
                np.int32
            ),
            np.insert(np.sqrt(term_freqs), row_starts, values.ravel()).astype(
                np.float32
            ),
            lengths_to_offsets(np.diff(offsets) + fixed_ids.shape[1]),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier."""

    features: FeatureConfig
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1. Null text is scored as an empty string."""
        score_batch = partial(_scores, features=self.features, machine=self.machine)
        return with_kernel_columns(
            docs,
            score_batch,
            "score double",
            metadata=_metadata_features(self.features.metadata),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    rank: int = 8,
    epochs: int = 4,
    penalty: float = 1e-4,
    max_examples: int = 20_000,
    max_entries: int = 8_000_000,
) -> QualityModel:
    """Train a classifier from ``labels``, which has a ``doc_id`` column and a ``label`` of 0 or 1.

    Training runs on the driver, on a hash-based sample of at most ``max_examples`` labelled ids. If the sample
    has more than ``max_entries`` feature entries (eight bytes each), it is downsampled to roughly that limit.
    Labels with a null or unmatched id, or a value other than 0 or 1, are ignored. Multiple labels for an id are
    averaged, and documents are deduplicated. With no training examples, the model scores every row 0.5.
    """
    label_col = unique_column_name(docs, "label")
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("double").isin(0, 1)
    )
    targets = valid_labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias(label_col)
    )
    sample = docs.join(
        broadcast(targets.orderBy(xxhash64("doc_id")).limit(max_examples)), "doc_id"
    )

    def featurize(batch: pa.RecordBatch) -> dict:
        rows = features.of(batch)
        return {
            "features": to_list_array(rows.features, rows.offsets),
            "amounts": to_list_array(rows.values, rows.offsets),
        }

    metadata = _metadata_features(features.metadata)
    sampling_key = (
        shiftrightunsigned(xxhash64("doc_id", text_or_empty(), metadata), 11) / 2.0**53
    )
    inputs = sample.select(
        "text",
        metadata.alias("metadata"),
        col(label_col).alias("label"),
        sampling_key.alias("draw"),
    )
    examples = with_kernel_columns(
        inputs,
        featurize,
        "features array<int>, amounts array<float>",
        metadata=col("metadata"),
    )
    examples = examples.drop("text", "metadata").dropDuplicates(["draw"])
    examples, total_entries = checkpoint_with_metric(examples, "sum(size(features))")
    table = (
        examples.filter(col("draw") < max_entries / (total_entries or 1))
        .toArrow()
        .sort_by("draw")
    )

    flat_columns = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "amounts")
    )
    rows = SparseRows(
        *flat_columns,
        lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
    )
    n_features = _FIRST_WORD + features.word_buckets
    machine = FactorizationMachine.fit(
        rows, table["label"].to_numpy(), n_features, rank, epochs, penalty
    )
    return QualityModel(features, machine)


def _scores(
    batch: pa.RecordBatch, features: FeatureConfig, machine: FactorizationMachine
) -> dict:
    return {"score": machine.probabilities(features.of(batch))}


def _metadata_features(columns: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(name), col(quoted(name)).cast("string")) for name in columns)
    buckets = (
        pmod(digest, lit(_METADATA_BUCKETS)) + _FIRST_METADATA for digest in hashes
    )
    return array(*buckets).cast("array<bigint>")


def _structural_features(statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's feature ids and values for the bias term, ratios and log-scale bins."""
    upper_weight, lower_bin = np.modf(
        np.clip(np.log2(statistics + 2**-8) + 8, 0, _BANDS - 2)
    )
    lower_bin = (
        lower_bin.astype(np.int64)
        + _FIRST_BAND
        + _BANDS * np.arange(statistics.shape[1])
    )
    dense_values = np.insert(np.sqrt(statistics[:, _SIZES:]), 0, 1, axis=1)
    feature_ids = [
        np.broadcast_to(np.arange(_FIRST_BAND), dense_values.shape),
        lower_bin,
        lower_bin + 1,
    ]
    return np.hstack(feature_ids), np.hstack(
        [dense_values, (1 - upper_weight) * _CATEGORY, upper_weight * _CATEGORY]
    )


def _text_statistics(
    texts: pa.Array, words: TokenizedTexts, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one row of sizes followed by ratios per text, given the ``counts`` of its distinct hashed words."""
    (data, byte_offsets), lines = utf8_bytes(texts), split_lines(texts)
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(bounds), 1)
        for bounds in (byte_offsets, words.offsets, lines.offsets)
    )
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, parent_indices(offsets), counts)
    prev_codes = np.roll(words.codes, 1).astype(np.int64)
    prev_codes[words.offsets[:-1][np.diff(words.offsets) > 0]] = -1
    bigrams = (
        pa.array(prev_codes << 32 | words.codes).dictionary_encode().indices.to_numpy()
    )

    def count_duplicates(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(bounds) - np.diff(count_codes(codes, bounds)[2])

    sizes = [n_words, n_bytes / n_words, n_words / n_lines]
    adjacent_duplicates = segment_sums(prev_codes == words.codes, words.offsets)
    word_stats = [
        np.diff(offsets),
        top_word_counts,
        adjacent_duplicates,
        count_duplicates(bigrams, words.offsets),
    ]
    repetition_ratios = [
        *(count / n_words for count in word_stats),
        count_duplicates(lines.codes, lines.offsets) / n_lines,
    ]
    byte_class_ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]
    return np.stack([*sizes, *repetition_ratios, *byte_class_ratios], axis=1)
