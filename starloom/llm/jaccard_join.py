"""An exact Jaccard similarity self-join on word shingles, using signature trees.

Trees can only be compared within a task, so Spark first co-locates the candidate pairs:

1. Documents with identical shingle sets are deduplicated.
2. Each set emits blocking keys, and any two similar sets are guaranteed to share one. A key is two shingles that
   are adjacent in hash order, so unrelated texts almost never share one, regardless of corpus size.
3. Sets that share a key form a block, identified by their minimum tag. Near-duplicates share
   hundreds of keys but few blocks, so their texts are replicated only a few times in the shuffle.
4. Blocks are partitioned into tiles of bounded size, and the trees of each tile are traversed together.

A tile emits one row per set rather than one per pair. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    changes,
    parent_indices,
    concat_ranges,
    rebatch_by_bytes,
    splitmix64,
)
from starloom.llm.frames import map_partitions_in_arrow, text_or_empty
from starloom.llm.jaccard_tiles import find_similarity_edges
from starloom.llm.shingles import shingle_sets, sort_segments
from starloom.operators.checkpoints import checkpoint_as_parquet, checkpoint_with_size
from starloom.operators.columns import unique_column_name
from starloom.operators.components import with_component
from starloom.operators.joins import lookup_join, with_group_aggregates
from starloom.operators.ordered import first_per_key

_BATCH_BYTES = 4 << 20
_COMMON_IN_BATCH, _MAX_COMMON_KEYS = 3, 1 << 19


class _FrequentKeys(NamedTuple):
    """High-frequency blocking keys in ascending order, with the count and block id of each."""

    keys: np.ndarray
    counts: np.ndarray
    blocks: np.ndarray


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_sets: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Each text is split on ASCII whitespace, with A-Z lowercased, and converted to a set of distinct word shingles.
    A text shorter than ``shingle_words`` has one shingle; a null text, or one without words, has none and no links.
    Two rows are linked if the Jaccard similarity of their sets is at least ``threshold``. ``n_links`` counts the
    other rows linked to a row, including exact duplicates, and ``component_id`` is the minimum id in its connected
    component. Rows with a null id are matched too, but nulls are ignored when choosing the component id.
    Each tile compares about ``tile_sets`` sets against as many others.
    """
    if not 0.5 < threshold <= 1 or shingle_words < 1 or tile_sets < 1:
        raise ValueError(
            "The threshold must be above 0.5 and at most 1, and shingles and tiles cannot be empty"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    doc_profiles, frequent_keys = _profile_shingle_sets(texts, shingle_words)
    distinct_sets = checkpoint_as_parquet(
        doc_profiles.filter("n_shingles > 0")
        .groupBy("set", "tag", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first"),
        )
        .select("set", "tag", "n_shingles", "copies", "first.doc_id", "first.text_hash")
    )
    assignments = checkpoint_as_parquet(
        _prune_block_assignments(
            _assign_blocks(texts, frequent_keys, exact_threshold, shingle_words).join(
                distinct_sets, "tag"
            ),
            exact_threshold,
        )
    )
    edges = checkpoint_as_parquet(
        find_similarity_edges(
            assignments, texts, exact_threshold, shingle_words, tile_sets
        )
    )

    linked_sets = distinct_sets.join(
        edges.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
    )
    linked_sets = linked_sets.selectExpr(
        "set", "doc_id", "coalesce(links, 0) + copies - 1 AS n_links"
    ).filter("n_links > 0")
    linked_sets = checkpoint_as_parquet(
        with_component(
            linked_sets, "set", edges.select("set", "root").filter("set <> root")
        )
    )
    components = with_group_aggregates(
        linked_sets, ["component"], F.min("doc_id").alias("smallest_id")
    )
    return lookup_join(
        doc_profiles,
        checkpoint_with_size(components.select("set", "smallest_id", "n_links")),
        ["set"],
        "left",
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "coalesce(smallest_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``near_duplicate_groups``.

    Groups are identified by that id, so at most one row is kept per id, including the null id.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    canonical_hash = F.min(
        when(col("doc_id").eqNullSafe(col("component_id")), col("text_hash"))
    )
    count_col = unique_column_name(docs, "rows")
    hash_col = unique_column_name(docs, "kept")
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias(count_col), canonical_hash.alias(hash_col)
    )
    duplicate_ids = checkpoint_with_size(
        id_stats.filter(f"{count_col} > 1 OR {hash_col} IS NULL")
    )
    flagged_docs = lookup_join(docs, duplicate_ids, ["doc_id"], "left", null_safe=True)
    deduplicated = flagged_docs.filter(isnull(count_col))
    if not duplicate_ids.rows.filter(isnotnull(hash_col)).isEmpty():
        shared_id_docs = flagged_docs.filter(col(hash_col) == xxhash64(text_or_empty()))
        deduplicated = deduplicated.union(
            first_per_key(shared_id_docs, ["doc_id"], [to_json(struct("*"))])
        )
    return deduplicated.drop(count_col, hash_col)


def _profile_shingle_sets(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, _FrequentKeys]:
    """Compute each row's ``set`` (a 128-bit digest), 64-bit ``tag`` and size, plus the frequent keys, in one pass.

    The choice of frequent keys affects only load balancing, never the result.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            (digests, tags), keys = _set_digests(shingles, offsets), _blocking_keys(
                shingles, offsets
            )
            distinct_keys, counts = np.unique(keys, return_counts=True)
            frequent_keys = distinct_keys[counts >= _COMMON_IN_BATCH]
            counts = counts[counts >= _COMMON_IN_BATCH]
            indices = _places(keys, frequent_keys)
            blocks = np.full(len(frequent_keys), np.iinfo(np.int64).max)
            np.minimum.at(
                blocks,
                indices[indices >= 0],
                tags[parent_indices(offsets)[indices >= 0]],
            )
            profile_columns = {"set": digests, "tag": tags, "size": np.diff(offsets)}
            parts = [
                {name: batch[name] for name in ("doc_id", "text_hash")}
                | profile_columns
            ]
            parts.append({"tag": blocks, "size": counts, "key": frequent_keys})
            yield from pa.concat_tables(
                map(pa.table, parts), promote_options="default"
            ).to_batches()

    schema = "doc_id long, text_hash long, set binary, tag long, size long, key long"
    profiles = checkpoint_as_parquet(
        map_partitions_in_arrow(texts, profile_partition, schema)
    )
    key_counts = (
        profiles.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.sum("size").alias("count"), F.min("tag"))
    )
    top_keys = (
        key_counts.orderBy(desc("count"), "key")
        .limit(_MAX_COMMON_KEYS)
        .toArrow()
        .sort_by("key")
    )
    doc_profiles = profiles.filter("key IS NULL").withColumnRenamed(
        "size", "n_shingles"
    )
    return doc_profiles, _FrequentKeys(
        *(column.to_numpy() for column in top_keys.columns)
    )


def _assign_blocks(
    texts: DataFrame,
    frequent_keys: _FrequentKeys,
    threshold: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Return each ``block`` and ``tag`` assignment with its count of ``keys``. Any two similar sets share a block.

    This uses prefix filtering. With shingles in cyclic order, two sets with an intersection of size ``o`` and a
    symmetric difference of size ``d`` share at least ``o - d`` adjacent pairs, which for similar sets is at least
    a fraction ``2 * threshold - 1`` of either set. So in any fixed order, their first shared key falls within a
    prefix of the remaining fraction plus one key. Frequent keys sort last, and those that fall within the prefix
    map directly to their block, which avoids shuffling on them.

    Each prefix is extended by the total number of keys that may later be pruned from the set and from its
    largest possible match.
    """
    suffix_fraction = (
        2 * threshold - 1 - _prunable_key_fraction(threshold) * (1 + 1 / threshold)
    )
    counts = np.append(frequent_keys.counts, 0)
    blocks = np.append(frequent_keys.blocks, 0)

    def emit_prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            shingles, offsets = shingle_sets(pc.unique(batch["text"]), shingle_words)
            keys, sizes = _blocking_keys(shingles, offsets), np.diff(offsets)
            sort_segments(keys, offsets)
            frequent_indices = _places(keys, frequent_keys.keys)
            order = np.argsort(
                parent_indices(offsets) << 40 | counts[frequent_indices], kind="stable"
            )
            prefix_lengths = np.array(
                [
                    min(size - ceil(size * suffix_fraction) + 1, size)
                    for size in sizes.tolist()
                ]
            )
            prefix_indices = order[concat_ranges(offsets[:-1], prefix_lengths)]
            tags = np.repeat(_set_digests(shingles, offsets)[1], prefix_lengths)
            is_frequent = frequent_indices[prefix_indices] >= 0
            null_block_ids = pa.nulls(np.count_nonzero(~is_frequent), pa.int64())
            yield pa.record_batch(
                {
                    "key": keys[prefix_indices[~is_frequent]],
                    "tag": tags[~is_frequent],
                    "named": null_block_ids,
                }
            )
            block_ids = blocks[frequent_indices[prefix_indices[is_frequent]]]
            tags = tags[is_frequent]
            block_ids, tags = np.unique(
                np.stack([block_ids, tags])[:, changes(block_ids) | changes(tags)],
                axis=1,
            )
            yield pa.record_batch({"key": tags, "tag": tags, "named": block_ids})

    key_window = Window.partitionBy("key")
    min_tag = F.min("tag").over(key_window)
    max_tag = F.max("tag").over(key_window)
    prefix_keys = map_partitions_in_arrow(
        texts.select("text"), emit_prefix_keys, "key long, tag long, named long"
    )
    block = coalesce("named", when(min_tag < max_tag, min_tag))
    assignments = (
        prefix_keys.withColumn("block", block)
        .filter("block IS NOT NULL")
        .groupBy("block", "tag")
    )
    return assignments.agg(
        count("*").alias("keys"), bool_or(isnotnull("named")).alias("by_common_keys")
    )


def _prunable_key_fraction(threshold: Fraction) -> Fraction:
    """Return the fraction of a set's keys that may be pruned."""
    return (2 * threshold - 1) / 24


def _prune_block_assignments(assignments: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop each set's block assignments with the fewest keys, up to its pruning budget.

    Such assignments typically come from documents that only share a passage.
    """
    prunable_fraction = _prunable_key_fraction(threshold)
    cumulative_keys = F.sum("keys").over(
        Window.partitionBy("tag", "set").orderBy("by_common_keys", "keys", "block")
    )
    is_required = col("by_common_keys") | (
        cumulative_keys * prunable_fraction.denominator
        > col("n_shingles") * prunable_fraction.numerator
    )
    return (
        assignments.withColumn("firm", is_required)
        .filter("firm")
        .drop("firm", "keys", "by_common_keys")
    )


def _blocking_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with the next one in its set, wrapping around from the last to the first."""
    next_shingles = np.roll(shingles, -1)
    is_nonempty = np.diff(offsets) > 0
    next_shingles[offsets[1:][is_nonempty] - 1] = shingles[offsets[:-1][is_nonempty]]
    return (splitmix64(shingles) + next_shingles).view(np.int64)


def _set_digests(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return digests, np.frombuffer(b"".join(digests), "<i8")[::2]


def _places(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the ascending array ``sorted_keys``, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_keys, keys, "right") - 1
    return np.where(sorted_keys[indices] == keys, indices, -1)
