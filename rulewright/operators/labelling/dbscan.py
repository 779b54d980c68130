"""Exact DBSCAN (Ester et al., KDD 1996) on a grid (Gan and Tao, SIGMOD 2015), without enumerating all neighbours.

Profiles concentrate in a few dense regions, where the number of neighbour pairs grows quadratically
with corpus size. To avoid this, points are deduplicated and assigned to grid cells small enough that
all points in a cell are neighbours. The algorithm then operates on *units*:

* a cell with enough profiles is one dense unit: all its points are core points in the same cluster;
* every other point is its own sparse unit. A cell has few of these, so they can be compared with
  all nearby points at linear cost.

Two dense units are linked if they contain a pair of neighbouring points, which is tested with bounding boxes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewright.functions.sql import array_expr, finite_or_null
from rulewright.operators.common.components import connected_components
from rulewright.operators.common.lookup import lookup_join
from rulewright.sources.scratch import materialize
from rulewright.vocabulary import COLUMN_KEY

# A column's missingness, uniqueness and relative frequency of its most common value.
FEATURES = (
    "value_absent",
    "unique_values",
    "try_divide(top_value_counts, property_count)",
)
RADIUS_SQUARED = 0.0007
MIN_NEIGHBOURS = 5

# Bounding boxes are subdivided until the unresolved pairs need at most this many point comparisons.
MAX_POINT_PAIRS = 20_000_000
_MAX_HALVINGS = 40
_JOINED_AXES = 3


@dataclass(frozen=True)
class _Space:
    """Builds SQL geometry expressions for points, which are structs with the fields x0, x1 and so on."""

    dimensions: int
    radius_squared: float

    @property
    def axes(self) -> list[str]:
        return [f"x{axis}" for axis in range(self.dimensions)]

    @property
    def side(self) -> float:
        """The cell side length, which keeps the diagonal just under the radius to allow for rounding error."""
        return math.sqrt(self.radius_squared / self.dimensions) * (1 - 1e-6)

    def point(self, coordinates: Sequence[str]) -> str:
        return (
            "struct("
            + ", ".join(f"{x} AS {axis}" for x, axis in zip(coordinates, self.axes))
            + ")"
        )

    def cell(self, depth: int = 0) -> str:
        return array_expr(
            f"floor(point.{axis} / {self.side!r}D * {2**depth})" for axis in self.axes
        )

    def box(self) -> str:
        """Build a bounding box aggregate: its corners, a representative point and the point count."""
        low, high = (
            self.point([f"{agg}(point.{axis})" for axis in self.axes])
            for agg in ("min", "max")
        )
        return f"struct({low} AS low, {high} AS high, min(point) AS member, count(*) AS points)"

    def are_neighbours(self, a: str, b: str) -> str:
        return self._within([f"({a}.{axis} - {b}.{axis})" for axis in self.axes])

    def may_touch(self, a: str, b: str) -> str:
        """Build a predicate for whether two bounding boxes are close enough to contain a pair of neighbours."""
        return self._within(
            [
                f"greatest({a}.low.{x} - {b}.high.{x}, {b}.low.{x} - {a}.high.{x}, 0D)"
                for x in self.axes
            ]
        )

    def _within(self, deltas: list[str]) -> str:
        return f"({' + '.join(f'{delta} * {delta}' for delta in deltas)} <= {self.radius_squared!r}D)"


def dbscan_profiles(
    corpus: DataFrame,
    features: Sequence[str] = FEATURES,
    radius_squared: float = RADIUS_SQUARED,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Run DBSCAN within each semantic type on `features` (SQL expressions over the metrics; 0 if missing).

    Clusters are numbered by the smallest column key among their core points. A border point joins the
    lowest-numbered neighbouring cluster, and noise is -1. The confidence is min(1, neighbours /
    `min_neighbours`), or 0 for noise. Returns cluster assignments with `is_core`.
    """
    space = _Space(len(features), radius_squared)
    point_expr = space.point(
        [f"coalesce({finite_or_null(feature)}, 0D)" for feature in features]
    )
    profiles = materialize(
        corpus.selectExpr(*COLUMN_KEY, "semantic_dtype", f"{point_expr} AS point")
    )
    points = _distinct_points(profiles, space, min_neighbours)
    units = materialize(
        points.groupBy("unit", "semantic_dtype", "cell", "dense").agg(
            F.expr(space.box()).alias("box"), F.min("name").alias("name")
        )
    )
    candidate_pairs = materialize(_nearby_units(units, space))

    # For each sparse point `a`, count its neighbours in each unit `b`, including its own.
    query_points = candidate_pairs.filter("NOT a_dense").selectExpr(
        "a", "a_box.member AS probe", "b AS unit"
    )
    sparse_edges = materialize(
        lookup_join(points, query_points, ["unit"])
        .filter(space.are_neighbours("probe", "point"))
        .groupBy("a", F.col("unit").alias("b"))
        .agg(F.sum("weight").alias("weight"))
    )
    neighbour_counts = sparse_edges.groupBy(F.col("a").alias("unit")).agg(
        F.sum("weight").alias("neighbours")
    )
    units = materialize(
        units.join(neighbour_counts, "unit", "left").selectExpr(
            "unit",
            "semantic_dtype",
            "name",
            f"least(neighbours / {min_neighbours}, 1D) AS density",
        )
    )
    dense_edges = _dense_links(
        points, candidate_pairs.filter("a_dense AND b_dense AND a < b"), space
    )
    unit_clusters = _number_clusters(units, sparse_edges.select("a", "b"), dense_edges)
    point_clusters = lookup_join(
        points.select("semantic_dtype", "point", "unit"), unit_clusters, ["unit"]
    )
    return lookup_join(
        profiles, point_clusters, ["semantic_dtype", "point"]
    ).selectExpr(
        *COLUMN_KEY,
        "'dbscan' AS clusterer",
        "concat(semantic_dtype, '_', coalesce(number, -1)) AS cluster_name",
        "IF(number IS NULL, 0D, density) AS confidence",
        "density = 1 AS is_core",
    )


def _distinct_points(
    profiles: DataFrame, space: _Space, min_neighbours: int
) -> DataFrame:
    """Return each distinct point with its profile count (`weight`), smallest column key (`name`), `cell` and `unit`."""
    cell_keys = ["semantic_dtype", "cell"]
    points = materialize(
        profiles.groupBy("semantic_dtype", "point")
        .agg(F.count("*").alias("weight"), F.min(F.struct(*COLUMN_KEY)).alias("name"))
        .selectExpr(
            "*", f"{space.cell()} AS cell", "monotonically_increasing_id() AS id"
        )
    )
    cells = points.groupBy(*cell_keys).agg(
        (F.sum("weight") >= min_neighbours).alias("dense"), F.min("id").alias("first")
    )
    return lookup_join(points, cells, cell_keys).selectExpr(
        "* EXCEPT (id, first)", "IF(dense, first, id) AS unit"
    )


def _nearby_units(units: DataFrame, space: _Space) -> DataFrame:
    """Find ordered pairs of units whose bounding boxes are within the radius, using an equi-join on grid cells."""
    join_dims = min(space.dimensions, _JOINED_AXES)
    max_offset = math.ceil(math.sqrt(space.radius_squared) / space.side)
    offsets = array_expr(
        array_expr(map(str, offset))
        for offset in product(range(-max_offset, max_offset + 1), repeat=join_dims)
    )
    neighbour_cell = array_expr(
        f"cell[{axis}] + step[{axis}]" for axis in range(join_dims)
    )
    left = units.selectExpr("*", f"explode({offsets}) AS step").selectExpr(
        "semantic_dtype",
        f"{neighbour_cell} AS block",
        "unit AS a",
        "dense AS a_dense",
        "box AS a_box",
    )
    right = units.selectExpr(
        "semantic_dtype",
        f"slice(cell, 1, {join_dims}) AS block",
        "unit AS b",
        "dense AS b_dense",
        "box AS b_box",
    )
    return left.join(right, ["semantic_dtype", "block"]).filter(
        space.may_touch("a_box", "b_box")
    )


def _dense_links(
    points: DataFrame, candidate_pairs: DataFrame, space: _Space
) -> DataFrame:
    """Find edges (`a`, `b`) between dense units that contain a pair of neighbouring points.

    A pair of boxes is linked if their representative points are neighbours, and pruned if the boxes are
    too far apart. The rest are subdivided until few enough point pairs remain for a brute-force comparison.
    """
    is_linked = space.are_neighbours("a_box.member", "b_box.member")
    root_cell_expr = "CAST(array() AS ARRAY<BIGINT>)"
    pairs = candidate_pairs.selectExpr(
        "a",
        "b",
        "a_box",
        "b_box",
        f"{root_cell_expr} AS a_part",
        f"{root_cell_expr} AS b_part",
    )
    edges = pairs.filter(is_linked).select("a", "b")
    cell_expr = root_cell_expr
    unresolved = pairs.filter(f"NOT {is_linked}")
    for depth in range(1, _MAX_HALVINGS + 1):
        if (
            unresolved.selectExpr(
                "coalesce(sum(1D * a_box.points * b_box.points), 0)"
            ).first()[0]
            <= MAX_POINT_PAIRS
        ):
            break
        unresolved_units = unresolved.selectExpr(
            "explode(array(a, b)) AS unit"
        ).distinct()
        child_boxes = materialize(
            lookup_join(points, unresolved_units, ["unit"], "left_semi")
            .groupBy(
                "unit",
                F.expr(cell_expr).alias("part"),
                F.expr(space.cell(depth)).alias("half"),
            )
            .agg(F.expr(space.box()).alias("box"))
        )
        cell_expr = space.cell(depth)
        pairs = materialize(
            _expand_box_pairs(unresolved, child_boxes)
            .filter(space.may_touch("a_box", "b_box"))
            .selectExpr(
                "a", "b", "a_box", "b_box", "a_half AS a_part", "b_half AS b_part"
            )
        )
        new_edges = pairs.filter(is_linked).select("a", "b").distinct()
        edges = edges.union(new_edges)
        unresolved = materialize(pairs.join(new_edges, ["a", "b"], "left_anti"))
    dense_points = points.filter("dense").selectExpr(
        "unit", f"{cell_expr} AS part", "point"
    )
    neighbour_pairs = _expand_box_pairs(unresolved, dense_points).filter(
        space.are_neighbours("a_point", "b_point")
    )
    return edges.union(neighbour_pairs.select("a", "b").distinct())


def _expand_box_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand both boxes of each pair into their `contents`, joining on `unit` and `part`."""
    expanded = pairs.select("a", "b", "a_part", "b_part")
    for side in "ab":
        aliases = {
            name: side if name == "unit" else f"{side}_{name}"
            for name in contents.columns
        }
        expanded = expanded.join(
            contents.withColumnsRenamed(aliases), [side, f"{side}_part"]
        )
    return expanded


def _number_clusters(
    units: DataFrame, sparse_edges: DataFrame, dense_edges: DataFrame
) -> DataFrame:
    """Return each unit's `density` and cluster `number` (null for noise)."""
    core_units = units.filter("density = 1")
    core_edges = sparse_edges.join(core_units.selectExpr("unit AS a"), "a").join(
        core_units.selectExpr("unit AS b"), "b"
    )
    components = connected_components(
        core_units.withColumnRenamed("unit", "node"),
        dense_edges.unionByName(core_edges),
    )
    # The window stays small: clusters are more than the radius apart, so the feature space volume bounds their count.
    cluster_id = (
        F.row_number().over(Window.partitionBy("semantic_dtype").orderBy("name")) - 1
    )
    component_clusters = (
        components.groupBy("semantic_dtype", "component")
        .agg(F.min("name").alias("name"))
        .select("component", cluster_id.alias("number"))
    )
    core_clusters = components.join(component_clusters, "component").selectExpr(
        "node AS b", "number"
    )
    neighbour_clusters = sparse_edges.unionByName(
        core_units.selectExpr("unit AS a", "unit AS b")
    ).join(core_clusters, "b")
    unit_clusters = neighbour_clusters.groupBy(F.col("a").alias("unit")).agg(
        F.min("number").alias("number")
    )
    return units.join(unit_clusters, "unit", "left").select("unit", "density", "number")
