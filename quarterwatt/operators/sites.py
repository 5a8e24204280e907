"""Group assets into sites: the connected components of the graph of neighbouring assets.

Positions are converted to 3D Cartesian coordinates, so the poles and the date line need no special
handling. Points are bucketed into grid cells small enough that all assets in a cell are neighbours,
making each cell a single graph node however dense it is. Edges between nearby cells are determined
exactly from their bounding boxes and extreme points. Only inconclusive box pairs are subdivided and
compared again, which avoids a cross join of assets.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import value_if
from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import floor_divide, total
from quarterwatt.operators.components import connected_components
from quarterwatt.storage.workspace import materialize

NEIGHBOUR_DISTANCE_M = 500.0
EARTH_RADIUS_M = 6_371_000.0

# Tolerance for distance comparisons, which also bounds the subdivision depth.
_PRECISION_M = 1e-6
# Neighbours are at most two cells apart on each axis; blocks four cells wide are the join key.
_SEARCH_RADIUS_CELLS = 2
_BLOCK_CELLS = 4
_AXES = ("x", "y", "z")


def assign_sites(
    assets: DataFrame, distance_m: float = NEIGHBOUR_DISTANCE_M
) -> DataFrame:
    """Return each asset's site id (the site's minimum asset id), site size and site capacity.

    An asset without valid coordinates forms its own site.
    """
    if not 0 < distance_m <= math.pi * EARTH_RADIUS_M:
        raise ValueError(
            "distance_m must be positive and at most half the earth's circumference"
        )
    chord_m = 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
    cell_size = chord_m / math.sqrt(3)
    asset_cells = materialize(_assign_grid_cells(assets, cell_size), "placed-assets")
    points = asset_cells.select("cell", "point").dropna().distinct()
    components = connected_components(_find_linked_cells(points, cell_size, chord_m))

    site_key = F.struct(
        F.coalesce("component", "cell"), value_if(F.isnull("cell"), "asset_id")
    )
    members = asset_cells.join(
        components.withColumnRenamed("node", "cell"), "cell", "left"
    ).select("asset_id", "capacity_kw", site_key.alias("site"))
    sites = members.groupBy("site").agg(
        F.min("asset_id").alias("site_id"),
        F.count("*").alias("site_assets"),
        total("capacity_kw").alias("site_capacity_kw"),
    )
    return members.join(sites, "site").drop("site", "capacity_kw")


def _assign_grid_cells(assets: DataFrame, cell_size: float) -> DataFrame:
    """Compute each asset's Cartesian ``point`` and grid ``cell``; null for invalid coordinates."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    xy_radius = EARTH_RADIUS_M * F.cos(lat)
    point = F.struct(
        (xy_radius * F.cos(lon)).alias("x"),
        (xy_radius * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    )
    has_valid_coords = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    asset_points = assets.select(
        "asset_id", "capacity_kw", F.when(has_valid_coords, point).alias("point")
    )
    return asset_points.withColumn(
        "cell", F.when(F.isnotnull("point"), _grid_index(cell_size))
    )


def _find_linked_cells(
    points: DataFrame, cell_size: float, chord_m: float
) -> DataFrame:
    """Return the edges ``(a, b)`` between cells that contain a pair of neighbouring points."""
    box_size = cell_size
    candidate_pairs = _pair_nearby_boxes(_compute_bounding_boxes(points, box_size))
    edges = []
    while True:
        comparisons = materialize(_compare_boxes(candidate_pairs, chord_m), "box-pairs")
        edges.append(comparisons.filter("is_linked").select("a", "b"))
        unresolved_pairs = comparisons.filter(~F.col("is_linked")).join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_by_name(*edges)
        box_size /= 2
        candidate_pairs = _subdivide_box_pairs(
            unresolved_pairs, _compute_bounding_boxes(points, box_size)
        )


def _compute_bounding_boxes(points: DataFrame, box_size: float) -> DataFrame:
    """Compute the bounds and up to six extreme points for each grid box."""
    point = F.col("point")
    sort_keys = [F.struct(point[axis], point) for axis in _AXES]
    extremes = (
        agg_fn(sort_key)["point"] for sort_key in sort_keys for agg_fn in (F.min, F.max)
    )
    distinct_extremes = F.array_distinct(F.array(*extremes))
    box = F.struct(
        "cell",
        "index",
        _per_axis(lambda axis: F.min(point[axis])).alias("low"),
        _per_axis(lambda axis: F.max(point[axis])).alias("high"),
        distinct_extremes.alias("outermost"),
        (F.size(distinct_extremes) == F.count("*")).alias("is_whole"),
    )
    indexed = points.withColumn("index", _grid_index(box_size))
    return indexed.groupBy("cell", "index").agg(box.alias("box"))


def _pair_nearby_boxes(boxes: DataFrame) -> DataFrame:
    """Pair each cell's box with the boxes in the eight blocks that its search radius overlaps."""

    def block_index(axis: str, offset: int) -> Column:
        return floor_divide(F.col("cell")[axis] + offset, _BLOCK_CELLS)

    left = boxes.select("cell", F.col("box").alias("one"))
    for axis in _AXES:
        nearby_blocks = F.sequence(
            block_index(axis, -_SEARCH_RADIUS_CELLS),
            block_index(axis, _SEARCH_RADIUS_CELLS),
        )
        left = left.withColumn(axis, F.explode(nearby_blocks))
    block_cols = (block_index(axis, 0).alias(axis) for axis in _AXES)
    right = boxes.select(F.col("box").alias("other"), *block_cols)
    return left.join(right, list(_AXES)).filter(F.col("one.cell") < F.col("other.cell"))


def _subdivide_box_pairs(
    unresolved_pairs: DataFrame, child_boxes: DataFrame
) -> DataFrame:
    """Expand each box pair into up to 64 pairs of child boxes."""
    parent_index = _per_axis(lambda axis: F.shiftright(F.col("index")[axis], 1))
    children = child_boxes.select("cell", parent_index, "box")
    with_left_child = unresolved_pairs.join(
        children.toDF("a", "a_index", "one"), ["a", "a_index"]
    )
    return with_left_child.join(
        children.toDF("b", "b_index", "other"), ["b", "b_index"]
    )


def _compare_boxes(pairs: DataFrame, chord_m: float) -> DataFrame:
    """Prune box pairs that cannot contain neighbours and flag those confirmed to contain them."""
    left, right = F.col("one"), F.col("other")

    def axis_gap(axis: str) -> Column:
        gap_above = left["low"][axis] - right["high"][axis]
        gap_below = right["low"][axis] - left["high"][axis]
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    def are_neighbours(p: Column, q: Column) -> Column:
        return _length(lambda axis: p[axis] - q[axis]) <= chord_m + _PRECISION_M

    is_linked = F.exists(
        left["outermost"],
        lambda p: F.exists(right["outermost"], lambda q: are_neighbours(p, q)),
    )
    has_inner_points = ~(left["is_whole"] & right["is_whole"])
    return pairs.filter(
        (_length(axis_gap) <= chord_m) & (has_inner_points | is_linked)
    ).select(
        left["cell"].alias("a"),
        left["index"].alias("a_index"),
        right["cell"].alias("b"),
        right["index"].alias("b_index"),
        is_linked.alias("is_linked"),
    )


def _grid_index(box_size: float) -> Column:
    return _per_axis(lambda axis: F.floor(F.col("point")[axis] / box_size))


def _per_axis(component_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(component_fn(axis).alias(axis) for axis in _AXES))


def _length(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = map(component_fn, _AXES)
    return F.sqrt(x**2 + y**2 + z**2)
