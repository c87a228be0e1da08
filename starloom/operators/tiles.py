"""Fixed-radius neighbour search on the globe, without materializing every pair of points.

Positions are converted to 3D Cartesian points, where Euclidean distance orders pairs as great-circle
distance does and neither the poles nor the antimeridian are special cases. The points in each grid cell
are sorted along a space-filling curve and split into tiles of bounded size; dense cells get further
levels of parent tiles. Traversing top-down, tile pairs whose bounding boxes are entirely within the
radius are resolved from their aggregates, those entirely outside it are pruned, and the rest are expanded.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.functions.syntax import quoted
from starloom.operators.checkpoints import checkpoint
from starloom.operators.columns import union_by_name
from starloom.operators.keys import with_surrogate_keys

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")

_CELL_SIDE_IN_RADII = 4
_CHILD_TILES = 8
_CURVE_STEPS = 2**20

# Minimum and maximum squared distance between the bounding boxes of tiles a and b.
_MIN_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0D), 2)"
    for axis in AXES
)
_MAX_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest(a.high_{axis} - b.low_{axis}, b.high_{axis} - a.low_{axis}), 2)"
    for axis in AXES
)


def chord_length(distance_metres: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line distance, in metres."""
    if not 0 < distance_metres < math.pi * EARTH_RADIUS_METRES:
        raise ValueError(
            "The distance must be positive and less than half of the Earth's circumference"
        )
    return (
        2 * EARTH_RADIUS_METRES * math.sin(distance_metres / (2 * EARTH_RADIUS_METRES))
    )


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in metres from the Earth's centre, given ``latitude`` and ``longitude``."""
    xy_radius_sql = f"{EARTH_RADIUS_METRES}D * cos(radians(latitude))"
    return df.selectExpr(
        "*",
        f"{xy_radius_sql} * cos(radians(longitude)) AS x",
        f"{xy_radius_sql} * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_METRES}D * sin(radians(latitude)) AS z",
    )


class TileSearch:
    """Spatial self-join of distinct points that are at most ``radius`` apart and match on the ``within`` columns.

    ``summary`` maps each point column to propagate to the SQL aggregate function that combines it.

    * ``points`` holds the input points with a unique ``node`` id.
    * ``open_pairs`` holds the leaf tile pairs still to be compared, as point arrays ``a`` and ``b``.
    * ``settled`` holds, per level, the tile pairs ``a`` and ``b`` whose points are all within the radius.

    Together the last two cover every ordered pair of neighbours exactly once. ``settled`` never pairs
    a tile with itself, so a point is paired with itself only in ``open_pairs``.
    """

    def __init__(
        self,
        points: DataFrame,
        radius: float,
        summary: Mapping[str, str],
        within: Sequence[str],
        tile_points: int,
    ) -> None:
        self._reach = f"{radius!r}D"
        self._side = f"{radius * _CELL_SIDE_IN_RADII!r}D"
        self._within = [quoted(name) for name in within]
        self._summary = summary
        self._combined = [
            expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in summary.items()
        ]
        self.points = self._along_curve(points)
        self._top_down = self._levels(tile_points)[::-1]
        self.settled: list[DataFrame] = []
        all_within_radius = (
            f"a.node <> b.node AND {_MAX_SQUARED_DISTANCE_SQL} <= pow({self._reach}, 2)"
        )
        pairs = self._top_pairs(self._top_down[0])
        for children in self._top_down[1:]:
            pairs = checkpoint(pairs)
            self.settled.append(pairs.filter(all_within_radius))
            pairs = self._child_pairs(
                pairs.filter(f"NOT ({all_within_radius})"), children
            )
        self.open_pairs = pairs.selectExpr("a.points AS a", "b.points AS b")

    def settled_summaries(self, side: str) -> list[DataFrame]:
        """For each point ``node``, aggregate the summaries of tile ``side`` over its ``settled`` pairs.

        Returns an empty list if no cell was dense enough to need parent tiles, otherwise a list of one DataFrame.
        """
        inherited = []
        *parent_levels, leaf_tiles = self._top_down
        for pairs, tiles in zip(self.settled, parent_levels, strict=True):
            level_summaries = pairs.select(
                "a.node", *(f"{side}.{name}" for name in self._summary)
            )
            totals = (
                union_by_name([level_summaries, *inherited])
                .groupBy("node")
                .agg(*self._combined)
            )
            inherited = [self._hand_down(totals, tiles, "children")]
        return [
            self._hand_down(totals, leaf_tiles, "points.node") for totals in inherited
        ]

    def _hand_down(
        self, totals: DataFrame, tiles: DataFrame, child_nodes_col: str
    ) -> DataFrame:
        """Propagate each tile's totals to the child tiles or points listed in the ``child_nodes_col`` array."""
        joined = totals.join(
            tiles.selectExpr("node", f"{child_nodes_col} AS heirs").hint("merge"),
            "node",
        )
        return joined.selectExpr("explode(heirs) AS node", *self._summary)

    def _cell(self, within: Sequence[str], indexes: Sequence[str]) -> str:
        """Return SQL for a grid cell key: the grouping columns and an index along each axis."""
        fields = [
            *within,
            *(f"{index} AS {axis}" for axis, index in zip(AXES, indexes, strict=True)),
        ]
        return f"struct({', '.join(fields)}) AS cell"

    def _along_curve(self, points: DataFrame) -> DataFrame:
        """Assign node ids in Z-order within each cell, so that consecutive ids are spatially close."""
        indexes = [f"floor({axis} / {self._side})" for axis in AXES]
        # Parsing binary digits as octal spaces them three bits apart, so the sum interleaves the axes.
        z_order_sql = " + ".join(
            f"{2**shift} * bigint(conv(bin(floor(({axis} / {self._side} - {index}) * {_CURVE_STEPS})), 8, 10))"
            for shift, (axis, index) in enumerate(zip(AXES, indexes, strict=True))
        )
        indexed = points.selectExpr(
            "*", self._cell(self._within, indexes), f"{z_order_sql} AS curve"
        )
        return with_surrogate_keys(
            indexed, ["cell", "curve", *AXES], key="node", start=0
        )

    def _levels(self, tile_points: int) -> list[DataFrame]:
        """Build the tile levels from the leaves up, until no cell has more than a few tiles."""
        boxes = self.points.selectExpr(
            "*",
            "node AS slot",
            *(
                f"{axis} AS {bound}_{axis}"
                for axis in AXES
                for bound in ("low", "high")
            ),
        )
        members_sql = f"collect_list(struct(node, {', '.join([*AXES, *self._summary])})) AS points"
        levels = [checkpoint(self._parents(boxes, tile_points, members_sql))]
        max_tiles_per_cell = (
            levels[0].groupBy("cell").count().agg(F.max("count")).first()[0] or 0
        )
        while max_tiles_per_cell > _CHILD_TILES:
            levels.append(
                checkpoint(
                    self._parents(
                        levels[-1], _CHILD_TILES, "collect_list(node) AS children"
                    )
                )
            )
            max_tiles_per_cell = math.ceil(max_tiles_per_cell / _CHILD_TILES)
        return levels

    def _parents(self, boxes: DataFrame, fanout: int, members_sql: str) -> DataFrame:
        """Group every ``fanout`` consecutive boxes in a cell into a tile with their bounding box and summary."""
        bound_exprs = (
            f"{aggregate}({bound}_{axis}) AS {bound}_{axis}"
            for axis in AXES
            for aggregate, bound in (("min", "low"), ("max", "high"))
        )
        return boxes.groupBy("cell", expr(f"slot div {fanout} AS slot")).agg(
            *map(expr, ["min(node) AS node", members_sql, *bound_exprs]),
            *self._combined,
        )

    def _top_pairs(self, tiles: DataFrame) -> DataFrame:
        """Pair each tile with those in the cells that intersect its bounding box, buffered by the radius."""
        probes = tiles.selectExpr("struct(*) AS a")
        for axis in AXES:
            first = f"floor((a.low_{axis} - {self._reach}) / {self._side})"
            last = f"floor((a.high_{axis} + {self._reach}) / {self._side})"
            probes = probes.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS {axis}"
            )
        probes = probes.selectExpr(
            "a", self._cell([f"a.cell.{name} AS {name}" for name in self._within], AXES)
        )
        return self._touching(
            probes.join(
                tiles.selectExpr("struct(*) AS b", "cell").hint("merge"), "cell"
            )
        )

    def _child_pairs(self, pairs: DataFrame, children: DataFrame) -> DataFrame:
        """Expand each tile pair into the child pairs that may still contain points within the radius."""
        candidates = pairs.selectExpr("explode(a.children) AS a_node", "b.children")
        candidates = candidates.selectExpr("a_node", "explode(children) AS b_node")
        for side in "ab":
            tiles = children.selectExpr(f"struct(*) AS {side}", f"node AS {side}_node")
            candidates = candidates.join(tiles.hint("merge"), f"{side}_node")
        return self._touching(candidates)

    def _touching(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose bounding boxes are at most the radius apart."""
        return pairs.select("a", "b").filter(
            f"{_MIN_SQUARED_DISTANCE_SQL} <= pow({self._reach}, 2)"
        )
