"""Connected components by iterative graph contraction.

Each iteration finds the local components within bounded chunks of edges and labels each with a
randomly chosen root node. Nodes that appear in several local components link them, and those links
form the much smaller graph for the next iteration. Long chains therefore shrink by a constant
factor per iteration, and a high-degree node contributes only one row per chunk.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, min_by

from starloom.operators.checkpoints import checkpoint_with_metric, checkpoint_with_size
from starloom.operators.joins import lookup_join

_CHUNK_EDGES = 500_000


def connected_components(
    edges: DataFrame, chunk_edges: int = _CHUNK_EDGES
) -> DataFrame:
    """Map each ``node`` in ``edges`` (two non-null columns of the same type) to its ``component``.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = edges.toDF("a", "b")
    parent_dfs = []
    while True:
        nodes_df, unresolved_count = _contract(edges, len(parent_dfs), chunk_edges)
        parent_dfs.append(nodes_df.select("node", "parent"))
        if not unresolved_count:
            break
        edges = (
            nodes_df.selectExpr("parent AS a", "explode(roots) AS b")
            .filter("a <> b")
            .repartition("a")
        )

    # Propagate the component labels from the final iteration back through the earlier ones.
    labels_df = parent_dfs.pop().toDF("node", "component")
    for parent_df in reversed(parent_dfs):
        joined_df = lookup_join(
            parent_df,
            checkpoint_with_size(labels_df.toDF("parent", "component")),
            ["parent"],
            "left",
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return labels_df


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labels = checkpoint_with_size(
        connected_components(edges).toDF(node_column, "component")
    )
    return lookup_join(df, labels, [node_column], "left").withColumn(
        "component", coalesce("component", node_column)
    )


def _contract(
    edges: DataFrame, seed: int, chunk_edges: int
) -> tuple[DataFrame, int | None]:
    """Return each node's local ``roots``, with one chosen as ``parent``, and the count of nodes with multiple roots."""
    dtype = edges.schema["a"].dataType.simpleString()
    ranked_df = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    roots_df = ranked_df.mapInArrow(
        lambda batches: map(_pieces, _chunk_edge_batches(batches, chunk_edges)),
        f"node {dtype}, root {dtype}, rank bigint",
    )
    nodes_df = roots_df.groupBy("node").agg(
        min_by("root", "rank").alias("parent"), collect_set("root").alias("roots")
    )
    return checkpoint_with_metric(nodes_df, "count_if(size(roots) > 1)")


def _chunk_edge_batches(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= chunk_edges:
            yield pa.concat_batches(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield pa.concat_batches(buffer)


def _pieces(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node in its local component."""
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    rank_order = np.argsort(ranks)
    # Dictionary codes are assigned in order of first appearance, so a lower code means a lower rank.
    encoded = (
        pa.concat_arrays([edges["a"], edges["b"]]).take(rank_order).dictionary_encode()
    )
    nodes = encoded.dictionary
    codes = np.empty_like(rank_order)
    codes[rank_order] = encoded.indices.to_numpy()
    node_ranks = np.empty(len(nodes), np.int64)
    node_ranks[codes] = ranks
    roots = local_connected_components(len(nodes), *np.split(codes, 2))
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "rank": node_ranks[roots]}
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node ID in each node's component, for an in-memory graph with zero-based IDs.

    Repeatedly hooks each edge's higher endpoint to its lower one and applies path compression until no edges remain.
    """
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
