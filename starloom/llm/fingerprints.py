"""FracMinHash (scaled MinHash) text sketches, implemented with built-in Spark functions.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Each shingle is sampled
independently of the rest of its text. Sketches therefore grow with text length and merge by set
union. Unlike fixed-size sketches, they can detect that a short text is contained in a very long one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.frames import text_or_empty

SCALE = 8
SHINGLE_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60


def with_fingerprints(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and ``fingerprint`` columns. Both depend only on the row's text, so no shuffle is needed."""
    sketched_df = docs.withColumn(
        "sketch", sketch(text_or_empty(), scale, shingle_words)
    )
    return sketched_df.withColumn(
        "fingerprint", fingerprint(col("sketch"), text_or_empty())
    )


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sampled hashes of a text's lowercased word shingles, deduplicated and sorted ascending.

    A text with fewer than ``shingle_words`` words forms one shingle. Null or blank text yields an empty sketch.
    """
    if scale < 1 or shingle_words < 1:
        raise ValueError("The scale and the words per shingle must be at least 1")

    def sample_hashes(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            digest = xxhash64(
                *(get(words, start + offset) for offset in range(shingle_words))
            )
            return shiftrightunsigned(digest, 64 - _HASH_BITS)

        hashes = transform(
            sequence(lit(0), greatest(size(words) - shingle_words, lit(0))),
            hash_shingle,
        )
        return when(size(words) > 0, downsample_sketch(hashes, scale)).otherwise(
            array().cast("array<bigint>")
        )

    return sort_array(
        array_distinct(
            _bind_once(
                regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), sample_hashes
            )
        )
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger scale without needing the original text."""
    return F.filter(hashes, lambda value: value < (1 << _HASH_BITS) // scale)


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches, which covers the shingles of both texts."""
    return sort_array(array_union(left, right))


def fingerprint(hashes: Column, text: Column) -> Column:
    """Serialize a sketch as comma-separated hexadecimal hashes.

    Short texts with empty sketches would all collide, so they fall back to ``=`` plus a hash of the full text.
    """
    serialized = array_join(transform(hashes, lambda value: F.hex(value)), ",")
    return when(size(hashes) > 0, serialized).otherwise(
        concat(lit("="), F.hex(xxhash64(text)))
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference; null if the query sketch is empty."""
    return try_divide(size(array_intersect(reference, query)), size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, whose lambdas would otherwise recompute it per element."""
    return transform(array(value), func)[0]
