"""Radius-based aggregation and clustering of geographic rows."""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.syntax import quoted
from starloom.operators.checkpoints import checkpoint_with_size
from starloom.operators.columns import union_by_name
from starloom.operators.components import with_component
from starloom.operators.joins import lookup_join
from starloom.operators.tiles import (
    AXES,
    TileSearch,
    chord_length,
    with_cartesian_coordinates,
)

VALID_COORDINATES_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

_TILE_POINTS = 256
_BITS_PER_BAND = 10


def with_nearby_totals(
    df: DataFrame,
    radius_metres: float,
    value_col: str,
    within: Sequence[str] = (),
    tile_points: int = _TILE_POINTS,
) -> DataFrame:
    """Add ``nearby_rows`` and ``nearby_total``: the count and ``value_col`` sum of other rows within the radius.

    Rows need a ``latitude``, a ``longitude`` and a value, and are only compared if their ``within`` columns match.
    The input is read twice. Rows are pre-aggregated by position, so duplicate positions add no search cost.
    """
    radius = chord_length(radius_metres)
    position_cols = [*within, "latitude", "longitude"]
    value_sql = f"double({quoted(value_col)})"
    # Subtract a row's own value from the sum of its magnitude band, or a huge value would round away the others.
    band_sql = f"coalesce(floor(log2(abs({value_sql})) / {_BITS_PER_BAND}), 0)"
    colocated_total_sql = f"aggregate(_here, 0D, (sum, each) -> sum + (each.total - IF(each.band = {band_sql}, {value_sql}, 0D)))"
    positions = (
        df.groupBy(*map(quoted, position_cols), expr(f"{band_sql} AS band"))
        .agg(count("*").alias("rows"), expr(f"sum({value_sql}) AS total"))
        .groupBy(*map(quoted, position_cols))
        .agg(
            *map(
                expr,
                (
                    "sum(rows) AS rows",
                    "sum(total) AS total",
                    "collect_list(struct(band, total)) AS bands",
                ),
            )
        )
    )
    search = TileSearch(
        with_cartesian_coordinates(positions),
        radius,
        {"rows": "sum", "total": "sum"},
        within,
        tile_points,
    )
    partial_sums = search.open_pairs.mapInArrow(
        lambda batches: (_sum_nearby_points(batch, radius) for batch in batches),
        "node bigint, rows bigint, total double",
    )
    neighbour_totals = (
        union_by_name([partial_sums, *search.settled_summaries("b")])
        .groupBy("node")
        .agg(F.sum("rows").alias("_rows"), F.sum("total").alias("_elsewhere"))
    )
    totals = search.points.join(neighbour_totals.hint("merge"), "node").selectExpr(
        *map(quoted, position_cols),
        "rows + _rows - 1 AS nearby_rows",
        "bands AS _here",
        "_elsewhere",
    )
    return lookup_join(
        df, checkpoint_with_size(totals), position_cols, null_safe=True
    ).selectExpr(
        *map(quoted, df.columns),
        "nearby_rows",
        f"_elsewhere + {colocated_total_sql} AS nearby_total",
    )


def with_nearby_component(
    df: DataFrame, radius_metres: float, tile_points: int = _TILE_POINTS
) -> DataFrame:
    """Add a connected ``component`` label, where an edge links rows at most ``radius_metres`` apart.

    Points are bucketed into cubes small enough that all points in a cube are connected. Components are
    then computed over the cubes, each of which has a bounded number of neighbours regardless of density.
    """
    radius = chord_length(radius_metres)
    cube_side = radius / math.sqrt(3)
    cube_sql = f"concat_ws(':', {', '.join(f'floor({axis} / {cube_side!r}D)' for axis in AXES)}) AS cube"
    points = with_cartesian_coordinates(df).selectExpr("*", cube_sql)
    search = TileSearch(
        points.select(*AXES, "cube").distinct(),
        radius,
        {"cube": "min"},
        (),
        tile_points,
    )
    leaf_edges = search.open_pairs.filter(
        "array_min(a.node) <= array_min(b.node)"
    ).mapInArrow(
        lambda batches: (_linked_cubes(batch, radius) for batch in batches),
        "a string, b string",
    )
    inter_tile_edges = [
        tile_pairs.selectExpr("a.cube AS a", "b.cube AS b")
        for tile_pairs in search.settled
    ]
    intra_tile_edges = [
        representatives.toDF("node", "a")
        .join(search.points.hint("merge"), "node")
        .selectExpr("a", "cube AS b")
        for representatives in search.settled_summaries("a")
    ]
    edges = (
        union_by_name([leaf_edges, *inter_tile_edges, *intra_tile_edges])
        .filter("a <> b")
        .distinct()
    )
    return with_component(points, "cube", edges).selectExpr(
        *map(quoted, df.columns), "component"
    )


def _tiles(column: pa.ListArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's slice of the flattened column, its node ids and its point coordinates."""
    points = column.flatten()
    nodes = points.field("node").to_numpy()
    coordinates = np.column_stack([points.field(axis).to_numpy() for axis in AXES])
    for start, end in pairwise([0, *np.cumsum(column.value_lengths().to_numpy())]):
        yield slice(start, end), nodes[start:end], coordinates[start:end]


def _compare_tile_pairs(
    pairs: pa.RecordBatch, radius: float
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile pair's slices of the flattened columns and a mask of distinct points within ``radius``."""
    for (a_slice, a_nodes, a), (b_slice, b_nodes, b) in zip(
        _tiles(pairs["a"]), _tiles(pairs["b"]), strict=True
    ):
        # Move the origin to one of the points, so coordinates are small enough to expand |a - b|^2 without losing precision.
        a, b = a - a[0], b - a[0]
        squared_distances = (-2 * a) @ b.T
        squared_distances += (a**2).sum(axis=1, keepdims=True)
        squared_distances += (b**2).sum(axis=1)
        yield a_slice, b_slice, (squared_distances <= radius**2) & np.not_equal.outer(
            a_nodes, b_nodes
        )


def _sum_nearby_points(pairs: pa.RecordBatch, radius: float) -> pa.RecordBatch:
    """For each point in tile ``a``, sum the row counts and totals of its neighbours in tile ``b``."""
    nodes = pairs["a"].flatten().field("node")
    b_points = pairs["b"].flatten()
    weights = np.column_stack(
        [b_points.field("rows").to_numpy(), b_points.field("total").to_numpy()]
    )
    sums = np.zeros((len(nodes), 2))
    for a_slice, b_slice, is_nearby in _compare_tile_pairs(pairs, radius):
        sums[a_slice] = is_nearby @ weights[b_slice]
    return pa.record_batch(
        {"node": nodes, "rows": sums[:, 0].astype(np.int64), "total": sums[:, 1]}
    )


def _linked_cubes(pairs: pa.RecordBatch, radius: float) -> pa.RecordBatch:
    """Return the distinct cube pairs with points within ``radius``, encoding pairs as integers to deduplicate."""
    a, b = (pairs[side].flatten().field("cube").dictionary_encode() for side in "ab")
    a_codes = a.indices.to_numpy().astype(np.int64) * len(b.dictionary)
    b_codes = b.indices.to_numpy()
    edge_codes = [
        np.unique(np.add.outer(a_codes[a_slice], b_codes[b_slice])[is_nearby])
        for a_slice, b_slice, is_nearby in _compare_tile_pairs(pairs, radius)
    ]
    a_indices, b_indices = np.divmod(
        np.unique(np.concatenate(edge_codes)), len(b.dictionary)
    )
    return pa.record_batch(
        {"a": a.dictionary.take(a_indices), "b": b.dictionary.take(b_indices)}
    )


# Pickle this module's helpers by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
