"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Tokens are summed per cell, a combination of source, language, topic or any other columns. Raking
then adjusts one scaling factor per value of each column in turn, until the expected token counts match every
column's target marginals. The product of a cell's factors is the sampling probability of its
documents. Documents are never shuffled, so skew towards one source adds no cost.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starloom.functions.syntax import quoted
from starloom.llm.arrays import lengths_to_offsets, split_words, count_codes
from starloom.llm.frames import text_or_empty, with_kernel_columns
from starloom.operators.columns import unique_column_name

_MAX_CELLS = 1_000_000
_MAX_SWEEPS, _SETTLED = 500, 1e-10
_MAX_LOG_FACTOR = 30.0
_KEYWORD_CHARS = 5
_TARGET_MISS_TOLERANCE = 0.01

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureWeights:
    """Weights proportional to each value's token count raised to ``power``: 1 keeps the mix, 0 makes it uniform."""

    power: float


Target = Mapping[Any, float] | TemperatureWeights


def sample_mixture(
    docs: DataFrame, targets: Mapping[str, Target], token_share: float, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag.

    Requires an ``n_tokens`` column. About ``token_share`` of all tokens are selected, distributed over the
    values of each column in ``targets`` according to its weights. Null is treated like any other value, and a
    value without a weight is never sampled. Sampling is without replacement: a value with too few tokens for
    its target is selected in full, and the shortfall is logged. Null or negative token counts are treated as 0.

    Sampling uses a hash of seed, id and text, so it is deterministic and duplicate rows get the same result.
    More than a million combinations of values raise a ``ValueError``, since fitting runs on the driver.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs a target, and a share of the tokens above 0 and at most 1"
        )
    aliases = [
        unique_column_name(docs, f"margin{index}_") for index in range(len(targets))
    ]
    margins = [col(quoted(column)) for column in targets]
    grouped = docs.groupBy(
        *(margin.alias(name) for margin, name in zip(margins, aliases, strict=True))
    )
    cells = (
        grouped.agg(F.sum(greatest("n_tokens", lit(0))).alias("tokens"))
        .limit(_MAX_CELLS + 1)
        .toArrow()
    )
    if cells.num_rows > _MAX_CELLS:
        raise ValueError(
            f"{list(targets)} have over {_MAX_CELLS} combinations; group their rare values first"
        )
    cells = cells.sort_by([(name, "ascending") for name in aliases])

    tokens = cells["tokens"].to_numpy().astype(float)
    encoded_columns = [
        cells[name].combine_chunks().dictionary_encode(null_encoding="encode")
        for name in aliases
    ]
    codes = [column.indices.to_numpy() for column in encoded_columns]
    target_totals = [
        token_share
        * tokens.sum()
        * _normalize_weights(
            target, column.dictionary.to_pylist(), np.bincount(code, tokens)
        )
        for target, column, code in zip(
            targets.values(), encoded_columns, codes, strict=True
        )
    ]
    probabilities = cells.select(aliases).append_column(
        "probability", pa.array(rake(tokens, codes, target_totals))
    )
    join_conditions = [
        margin.eqNullSafe(col(name))
        for margin, name in zip(margins, aliases, strict=True)
    ]
    weighted = docs.drop("probability").join(
        broadcast(docs.sparkSession.createDataFrame(probabilities)), join_conditions
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 11) / 2.0**53
    )
    return weighted.drop(*aliases).withColumn(
        "selected", uniform_draw < col("probability")
    )


def rake(
    tokens: np.ndarray, codes: Sequence[np.ndarray], target_totals: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit per-cell probabilities so that cells with code ``v`` in margin ``m`` yield ``target_totals[m][v]`` tokens."""
    is_eligible = np.all(
        [target[code] > 0 for code, target in zip(codes, target_totals, strict=True)],
        axis=0,
    )
    log_factors = [np.zeros(len(target)) for target in target_totals]
    probabilities = is_eligible.astype(float)
    for _ in range(_MAX_SWEEPS):
        prev_probabilities = probabilities
        for code, target, factors in zip(
            codes, target_totals, log_factors, strict=True
        ):
            expected = np.bincount(code, tokens * probabilities)
            factors += np.log(
                np.divide(
                    target, expected, out=np.ones(len(target)), where=expected > 0
                )
            )
            factors.clip(-_MAX_LOG_FACTOR, _MAX_LOG_FACTOR, out=factors)
            cell_log_factors = sum(
                margin_factors[margin_codes]
                for margin_factors, margin_codes in zip(log_factors, codes, strict=True)
            )
            probabilities = is_eligible * np.exp(np.minimum(cell_log_factors, 0))
        if np.allclose(probabilities, prev_probabilities, rtol=0, atol=_SETTLED):
            break
    for margin, (code, target) in enumerate(zip(codes, target_totals, strict=True)):
        abs_error = np.abs(np.bincount(code, tokens * probabilities) - target).sum()
        if abs_error > _TARGET_MISS_TOLERANCE * target.sum():
            log.warning(
                "Target %d cannot be met: it is missed by %.0f of %.0f tokens",
                margin,
                abs_error,
                target.sum(),
            )
    return probabilities


def _normalize_weights(target: Target, values: list, tokens: np.ndarray) -> np.ndarray:
    """Return the target's weights, normalized to sum to 1 over the values that have tokens."""
    uses_temperature = isinstance(target, TemperatureWeights)
    weights = (
        np.maximum(tokens, 1) ** target.power
        if uses_temperature
        else np.array([target.get(v, 0.0) for v in values])
    )
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative")
    weights = weights * (tokens > 0)
    return weights / (weights.sum() or 1.0)


def with_keyword_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that is not yet tokenized or labelled.

    Tokens are whitespace-separated words. A text's keyword is its most frequent word of five or more
    characters, and keywords are hashed into topics. A text without such a word has a null topic.
    """
    return with_kernel_columns(
        docs, partial(_keyword_topics, topics=topics), "n_tokens long, topic int"
    )


def _keyword_topics(batch: pa.RecordBatch, topics: int) -> dict:
    words = split_words(pc.ascii_lower(batch["text"]))
    is_eligible = (pc.utf8_length(words.vocabulary).to_numpy() >= _KEYWORD_CHARS)[
        words.codes
    ]
    codes, counts, offsets = count_codes(
        words.codes[is_eligible], lengths_to_offsets(is_eligible)[words.offsets]
    )
    # Break frequency ties by choosing the word with the highest hash.
    rank_keys = counts << 32 | (words.hashes() >> 32).astype(np.int64)[codes]
    keyword_hashes = (
        np.maximum.reduceat(np.append(rank_keys, 0), offsets[:-1]) & 0xFFFFFFFF
    )
    topic = pa.array(keyword_hashes % topics, pa.int32(), mask=np.diff(offsets) == 0)
    return {"n_tokens": np.diff(words.offsets), "topic": topic}
