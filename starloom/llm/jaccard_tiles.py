"""Find similar pairs within the blocks of a Jaccard join, for blocks of any size.

A large block is partitioned into slices, and each pair of slices forms a tile processed by one task. Most large
blocks are clusters of near-duplicates, for which tiling would be quadratic. Jaccard distance satisfies the triangle
inequality, so all sets within half the maximum distance of a cluster's centre are similar to each other. They form
the cluster's core, whose links are counted without pairwise comparison; only the sets outside it need tiles.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from starloom.llm.arrays import to_list_array, lengths_to_offsets
from starloom.llm.frames import map_groups_in_arrow, with_kernel_columns
from starloom.llm.shingles import shingle_sets
from starloom.llm.signature_tree import count_common_bits, shared_bitmaps, similar_pairs
from starloom.operators.checkpoints import checkpoint_as_parquet, checkpoint_with_size
from starloom.operators.components import local_connected_components
from starloom.operators.joins import lookup_join, with_group_aggregates
from starloom.operators.ordered import first_per_key

# A set's weight when sizing slices: 1, or proportionally more above 512 shingles.
_SET_WEIGHT_SQL = "greatest(n_shingles / 512, 1)"


def find_similarity_edges(
    assignments: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    tile_sets: int,
) -> DataFrame:
    """Return edges from a ``set`` to a connected ``root``, with a partial count of its ``links`` to other sets' rows.

    ``assignments`` is a checkpointed table of ``block`` and ``set`` pairs, with the set's ``n_shingles``, its number
    of ``copies``, and the ``doc_id`` and ``text_hash`` of a representative row in ``texts``.
    """
    settings = {"threshold": threshold, "shingle_words": shingle_words}
    candidates = _build_candidates(assignments, texts, tile_sets)
    cores = checkpoint_with_size(_assign_cores(candidates, **settings))
    tiles = _tiles(
        lookup_join(candidates, cores, ["set", "copies"], "left"), tile_sets
    ).groupBy("block", "low", "high")
    tile_edges = map_groups_in_arrow(
        tiles, _join_tile, "set binary, root binary, links long", **settings
    )
    core_edges = with_group_aggregates(
        cores.rows, ["core"], F.min("set").alias("root"), F.sum("copies").alias("rows")
    )
    return tile_edges.union(core_edges.selectExpr("set", "root", "rows - copies"))


def _slice_count(sets: Column, total_weight: Column, tile_sets: int) -> Column:
    return F.least(ceil(total_weight / tile_sets), sets).cast("int")


def _build_candidates(
    assignments: DataFrame, texts: DataFrame, tile_sets: int
) -> DataFrame:
    """Checkpoint each set that shares a block, with one text, its sorted ``blocks`` and its ``largest`` block."""
    n_slices = _slice_count(count("*"), F.sum(expr(_SET_WEIGHT_SQL)), tile_sets)
    block_size_key = struct("slices", "company", "block")
    blocks_per_set = (
        with_group_aggregates(
            assignments,
            ["block"],
            count("*").alias("company"),
            n_slices.alias("slices"),
        )
        .filter("company > 1")
        .groupBy("set", "n_shingles", "copies", "doc_id", "text_hash")
        .agg(
            sort_array(collect_list("block")).alias("blocks"),
            F.max(block_size_key).alias("largest"),
        )
    )
    with_texts = lookup_join(
        texts,
        checkpoint_with_size(blocks_per_set),
        ["doc_id", "text_hash"],
        null_safe=True,
    )
    return checkpoint_as_parquet(first_per_key(with_texts, ["set"], ["doc_id"]))


def _assign_cores(
    candidates: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the sets near the centre of their largest block, with that block's id as their ``core``.

    Only blocks with multiple slices get a core. Any centre gives exact results, so it is computed from
    a single slice, as the shingles present in a majority of that slice's sets.
    """
    large_block_sets = candidates.filter("largest.slices > 1").withColumn(
        "core", col("largest.block")
    )
    first_slices = (
        large_block_sets.filter("pmod(hash(set), largest.slices) = 0")
        .select("core", "text")
        .groupBy("core")
    )
    centres = map_groups_in_arrow(
        first_slices,
        _compute_centre,
        "core long, centre array<long>",
        shingle_words=shingle_words,
    )
    is_near = partial(
        _is_near_centre, least=(1 + threshold) / 2, shingle_words=shingle_words
    )
    flagged_sets = with_kernel_columns(
        lookup_join(large_block_sets, checkpoint_with_size(centres), ["core"]),
        is_near,
        "near boolean",
        centre=col("centre"),
    )
    return flagged_sets.filter("near").select("set", "copies", "core")


def _compute_centre(sets: pa.Table, shingle_words: int) -> pa.Table:
    shingles, counts = np.unique(
        shingle_sets(sets["text"].combine_chunks(), shingle_words)[0],
        return_counts=True,
    )
    centre = shingles[2 * counts > sets.num_rows].view(np.int64)
    return pa.table(
        {
            "core": sets["core"][:1],
            "centre": to_list_array(centre, lengths_to_offsets([len(centre)])),
        }
    )


def _is_near_centre(batch: pa.RecordBatch, least: Fraction, shingle_words: int) -> dict:
    shingles, offsets = shingle_sets(batch["text"], shingle_words)
    pairs = zip(
        np.split(shingles.view(np.int64), offsets[1:-1]), batch["centre"], strict=True
    )
    overlap = np.array(
        [
            len(np.intersect1d(shingle_set, centre.values, assume_unique=True))
            for shingle_set, centre in pairs
        ]
    )
    union = np.diff(offsets) + batch["centre"].value_lengths().to_numpy() - overlap
    return {"near": overlap * least.denominator >= union * least.numerator}


def _tiles(candidates: DataFrame, tile_sets: int) -> DataFrame:
    """Replicate each set to all of its tiles, where a tile pairs a ``low`` and a ``high`` slice of a block.

    A block's last slices hold its largest core, and its first slices hold the remaining sets (the ``fringe``).
    No tile pairs two core slices.
    """
    assignments = candidates.selectExpr("*", "posexplode(blocks) AS (place, block)")
    core_stats = assignments.groupBy("block", "core").agg(
        count("*").alias("sets"), F.sum(expr(_SET_WEIGHT_SQL)).alias("places")
    )
    main_core = F.max(when(col("core").isNotNull(), struct("sets", "core", "places")))
    core_size, core_weight = (
        coalesce(main_core[name], lit(0)) for name in ("sets", "places")
    )
    slice_counts = core_stats.groupBy("block").agg(
        main_core["core"].alias("main_core"),
        _slice_count(
            F.sum("sets") - core_size, F.sum("places") - core_weight, tile_sets
        ).alias("fringe"),
        _slice_count(core_size, core_weight, tile_sets).alias("inner"),
    )
    in_core = "core = main_core"
    return (
        lookup_join(
            assignments,
            checkpoint_with_size(slice_counts.filter("fringe > 1 OR inner > 0")),
            ["block"],
            "left",
        )
        .fillna({"fringe": 1, "inner": 0})
        .filter("fringe > 0")
        .selectExpr(
            "*",
            f"IF({in_core}, fringe + pmod(hash(set), inner), pmod(hash(set), fringe)) AS own",
            f"explode(sequence(0, fringe - 1 + IF({in_core}, 0, inner))) AS other",
        )
        .selectExpr(
            "block",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own <= other AS is_left",
            "slice(blocks, 1, place) || array_compact(array(~core)) AS met_in",
            "set",
            "copies",
            "text",
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction, shingle_words: int) -> pa.Table:
    """Return each linked set in the tile, with the ``root`` of its connected component and its count of linked rows."""
    is_left = tile["is_left"].to_numpy()
    sets = tile["set"]
    copies = tile["copies"].to_numpy()
    left = np.flatnonzero(is_left)
    right = None if tile["low"][0] == tile["high"][0] else np.flatnonzero(~is_left)
    shingles, offsets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    src, dst = similar_pairs(shingles, offsets, left, right, threshold)

    # Skip pairs that share a core or an earlier block, since they are already counted there.
    prior_groups = tile["met_in"].combine_chunks()
    group_bitmaps = shared_bitmaps(
        prior_groups.flatten().to_numpy(),
        lengths_to_offsets(prior_groups.value_lengths().to_numpy()),
    )
    is_new = count_common_bits(group_bitmaps, group_bitmaps, src, dst) == 0
    src, dst = src[is_new], dst[is_new]

    link_counts = np.bincount(src, copies[dst], len(sets)) + np.bincount(
        dst, copies[src], len(sets)
    )
    roots = sets.take(local_connected_components(len(sets), src, dst))
    return pa.table(
        {"set": sets, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
