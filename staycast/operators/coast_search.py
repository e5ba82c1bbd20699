"""Spatial joins between properties and the coast.

Both sides are deduplicated first. Each search then descends a grid hierarchy and prunes irrelevant
cells, so each location is compared with only a few vertices regardless of coastline density.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.geo import (
    EARTH_RADIUS_KM,
    Box,
    has_bounding_box,
    haversine_km,
    is_valid_coordinate,
    min_distance_to_box_km,
    bounding_box,
)
from staycast.functions.numbers import null_to_zero
from staycast.operators import grids
from staycast.operators.coastline import parse_coastline_vertices, deduplicate_shapes
from staycast.operators.grids import CELL, SPOT, location_coords, unpack, vertex_coords
from staycast.sources.scratch import materialize

SEARCH_RADIUS_KM = 30.0
COAST_COLUMNS = (
    "if_near_coast",
    "distance_from_coast",
    "nearest_coastal_longitude",
    "nearest_coastal_latitude",
)
BOX_COLUMNS = ("min_latitude", "max_latitude", "min_longitude", "max_longitude")

# Grids are refined until no cell has more vertices than this. Affects performance only, not results.
CELL_CAPACITY = 256

# Added to distance bounds so that rounding errors never prune the cell containing the nearest vertex.
_ROUNDING_TOLERANCE_KM = 1e-6

# The unbounded search runs per tile of locations from 128-degree cells down to 1/4 degree, then
# per location down to cells with a diagonal of at most 615 m.
_TILE_SCALES = (1 / 128, 1 / 16, 1 / 2, 4.0)
_LOCATION_SCALES = (32.0, 256.0)
# Every location is within 10 km of the centre of its 1/8-degree tile.
_TILES_PER_DEGREE = 8
_TILE_RADIUS_KM = 10.0
# Snapping a location to the nearest 1/512 degree changes its distance by at most 155 m.
_LOCATIONS_PER_DEGREE = 512
# The final level skips cells that cannot improve on the best distance by more than both tolerances.
_ABS_TOLERANCE_KM = 0.6
_REL_TOLERANCE = 0.015


def find_nearest_coast(
    properties: DataFrame,
    points: DataFrame,
    radius_km: float = SEARCH_RADIUS_KM,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add ``COAST_COLUMNS`` for the nearest coast point within each property's search box, if any.

    The result is exact. Ties are broken by lowest longitude, then latitude. The distance can exceed
    ``radius_km`` for points in the corners of the box.
    """
    vertices = materialize(
        _filter_nearby_vertices(
            grids.rename_to_vertex_columns(points.select(*SPOT)), properties, radius_km
        ).distinct()
    )
    scales = grids.choose_grid_scales(
        vertices, _choose_scale_for_radius(radius_km), cell_capacity
    )
    box = unpack("box")
    distance = haversine_km(*location_coords(), *vertex_coords())
    frontier = _explode_search_box_cells(
        grids.get_distinct_locations(properties), radius_km
    )
    for children in grids.child_cells(vertices, scales):
        cells = grids.expand_frontier(frontier, children).where(
            box.overlaps(unpack("extent"))
        )
        upper_bound = F.when(box.holds(*vertex_coords()), distance).otherwise(math.inf)
        frontier = _prune_cells(
            _add_distance_bounds(cells, upper_bound), _ROUNDING_TOLERANCE_KM
        ).select(*SPOT, *CELL, "box")
    nearest = (
        _join_vertices_in_box(frontier, vertices, scales[-1])
        .withColumn("km", distance)
        .groupBy(*SPOT)
        .agg(F.min(F.struct("km", "vertex_lon", "vertex_lat")).alias("nearest"))
    )
    return (
        properties.join(nearest, SPOT, "left")
        .select(
            *properties.columns, F.col("nearest").isNotNull().cast("int"), "nearest.*"
        )
        .toDF(*properties.columns, *COAST_COLUMNS)
    )


def find_points_in_range(
    properties: DataFrame, points: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Return one row per property and coast point (``vertex_lat``, ``vertex_lon``) in its search box."""
    vertices = _filter_nearby_vertices(
        grids.rename_to_vertex_columns(points), properties, radius_km
    )
    pairs = _join_vertices_in_box(
        _explode_search_box_cells(properties, radius_km),
        vertices,
        _choose_scale_for_radius(radius_km),
    )
    return pairs.select(*properties.columns, *vertices.columns)


def count_points_in_range(
    properties: DataFrame,
    shapes: DataFrame,
    radius_km: float = SEARCH_RADIUS_KM,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add the search box as ``BOX_COLUMNS``, with exact counts of the coast points and shapes inside it.

    Duplicate shapes are searched once and weighted by their count. Cells fully contained in a box use
    pre-aggregated totals, so only cells on the box boundary are expanded.
    """
    shape_keys = ["shape_id", "copies"]
    total_repeats = F.sum("repeats").alias("repeats")
    vertices = materialize(
        _filter_nearby_vertices(
            grids.rename_to_vertex_columns(
                parse_coastline_vertices(deduplicate_shapes(shapes))
            ),
            properties,
            radius_km,
        )
        .groupBy(*shape_keys, *vertex_coords())
        .agg(F.count("*").alias("repeats"))
    )
    scales = grids.choose_grid_scales(
        vertices, _choose_scale_for_radius(radius_km), cell_capacity
    )
    box, extent = unpack("box"), unpack("extent")
    frontier = _explode_search_box_cells(
        grids.get_distinct_locations(properties), radius_km
    )
    matches = []
    for scale, children in zip(scales[1:], grids.child_cells(vertices, scales)):
        cells = grids.expand_frontier(frontier, children)
        cell_totals = (
            grids.assign_cells(vertices, scale)
            .groupBy(*CELL, *shape_keys)
            .agg(total_repeats)
        )
        matches.append(cells.where(box.contains(extent)).join(cell_totals, CELL))
        frontier = cells.where(box.overlaps(extent) & ~box.contains(extent)).select(
            *SPOT, *CELL, "box"
        )
    matches.append(_join_vertices_in_box(frontier, vertices, scales[-1]))
    counts = (
        reduce(
            DataFrame.unionByName,
            [df.select(*SPOT, *shape_keys, "repeats") for df in matches],
        )
        .groupBy(*SPOT, *shape_keys)
        .agg(total_repeats)
        .groupBy(*SPOT)
        .agg(
            F.sum(F.col("repeats") * F.col("copies")).alias("n_points"),
            F.sum("copies").alias("n_shapes"),
        )
    )
    bounds = [
        F.when(has_bounding_box(*location_coords()), bound)
        for bound in bounding_box(*location_coords(), radius_km)
    ]
    return (
        properties.join(counts, SPOT, "left")
        .select(
            *properties.columns,
            *bounds,
            null_to_zero("n_points"),
            null_to_zero("n_shapes"),
        )
        .toDF(*properties.columns, *BOX_COLUMNS, "n_points", "n_shapes")
    )


def estimate_coast_distance(properties: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``is_located`` and ``distance_km`` to the nearest coast point worldwide, accurate to 1 km or 2 percent.

    The search starts from the eight cells that cover the globe. The coarse levels run once per tile,
    so their cost is bounded by the area containing properties, regardless of the property count.
    """
    is_located = is_valid_coordinate(*location_coords())
    snapped_coords = {
        f"snapped_{name}": F.when(
            is_located, _snap_to_grid(name, _LOCATIONS_PER_DEGREE)
        )
        for name in SPOT
    }
    snapped_properties = properties.withColumns(
        {"is_located": is_located, **snapped_coords}
    )
    locations = (
        snapped_properties.where("is_located").select(*snapped_coords).toDF(*SPOT)
    )
    vertices = grids.rename_to_vertex_columns(points.where(is_located))
    *tile_levels, location_level, final_level = grids.child_cells(
        vertices, _TILE_SCALES + _LOCATION_SCALES
    )

    tile_coords = {
        f"tile_{name}": _snap_to_grid(name, _TILES_PER_DEGREE) for name in SPOT
    }
    tile_frontier = _search_tiles(
        locations.select(*tile_coords.values()).toDF(*SPOT), tile_levels
    ).toDF(*tile_coords, *CELL, "best")
    frontier = (
        grids.get_distinct_locations(locations)
        .withColumns(tile_coords)
        .join(tile_frontier, list(tile_coords))
    )

    best_distance = F.col("best")
    lower_bound = F.col("possible")
    tolerance = F.greatest(F.lit(_ABS_TOLERANCE_KM), lower_bound * _REL_TOLERANCE)
    distances = (
        _descend_and_prune(frontier, location_level, _ROUNDING_TOLERANCE_KM)
        .where(
            (F.col("known") == best_distance)
            | (lower_bound + tolerance < best_distance)
        )
        .join(final_level, CELL)
        .groupBy(*SPOT)
        .agg(
            F.min(
                F.least(
                    best_distance, haversine_km(*location_coords(), *vertex_coords())
                )
            )
        )
        .toDF(*snapped_coords, "distance_km")
    )
    return snapped_properties.join(distances, list(snapped_coords), "left").select(
        *properties.columns, "is_located", "distance_km"
    )


def _search_tiles(centres: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return, per tile, the cells that may contain any of its locations' nearest vertex, with an upper distance bound."""
    globe = Box(*map(F.lit, (-90.0, 90.0, -180.0, 180.0)))
    frontier = grids.explode_covering_cells(
        grids.get_distinct_locations(centres), globe, _TILE_SCALES[0]
    )
    frontier = frontier.withColumn("best", F.lit(math.inf))
    for children in levels:
        frontier = _descend_and_prune(frontier, children, 2 * _TILE_RADIUS_KM)
    return materialize(
        frontier.select(*SPOT, *CELL, (F.col("best") + _TILE_RADIUS_KM).alias("best"))
    )


def _descend_and_prune(
    frontier: DataFrame, children: DataFrame, margin_km: float
) -> DataFrame:
    cells = _add_distance_bounds(
        grids.expand_frontier(frontier, children),
        haversine_km(*location_coords(), *vertex_coords()),
    )
    # Pre-filter on the previous level's best distance to shuffle fewer rows.
    return _prune_cells(
        cells.where(F.col("possible") <= F.col("best") + margin_km), margin_km
    )


def _add_distance_bounds(cells: DataFrame, upper_bound: Column) -> DataFrame:
    """Replace each cell's extent and representative vertex with upper (``known``) and lower (``possible``) bounds."""
    lower_bound = min_distance_to_box_km(*location_coords(), unpack("extent"))
    return cells.withColumns({"known": upper_bound, "possible": lower_bound}).drop(
        "extent", *vertex_coords()
    )


def _prune_cells(cells: DataFrame, margin_km: float) -> DataFrame:
    """Keep cells whose lower bound is at most their location's ``best`` known distance plus ``margin_km``."""
    best_distance = F.min("known").over(Window.partitionBy(*SPOT))
    return cells.withColumn("best", best_distance).where(
        F.col("possible") <= F.col("best") + margin_km
    )


def _choose_scale_for_radius(radius_km: float) -> float:
    """Return a grid scale at which a search box overlaps only a few cells."""
    return 2.0 ** -math.ceil(math.log2(math.degrees(radius_km / EARTH_RADIUS_KM)))


def _explode_search_box_cells(locations: DataFrame, radius_km: float) -> DataFrame:
    with_boxes = locations.where(has_bounding_box(*location_coords())).withColumn(
        "box", grids.pack(bounding_box(*location_coords(), radius_km))
    )
    return grids.explode_covering_cells(
        with_boxes, unpack("box"), _choose_scale_for_radius(radius_km)
    )


def _filter_nearby_vertices(
    vertices: DataFrame, properties: DataFrame, radius_km: float
) -> DataFrame:
    """Keep vertices in cells that overlap a search box, so distant coasts are neither materialized nor refined.

    The cells are materialized so that Spark knows their size, which grows with the area containing properties.
    As long as they are small enough to broadcast, distant vertices are filtered out before any shuffle.
    """
    search_cells = materialize(
        _explode_search_box_cells(properties.select(*SPOT), radius_km)
        .select(*CELL)
        .distinct()
    )
    return (
        grids.assign_cells(vertices, _choose_scale_for_radius(radius_km))
        .join(search_cells, CELL, "left_semi")
        .drop(*CELL)
    )


def _join_vertices_in_box(
    frontier: DataFrame, vertices: DataFrame, scale: float
) -> DataFrame:
    return frontier.join(grids.assign_cells(vertices, scale), CELL).where(
        unpack("box").holds(*vertex_coords())
    )


def _snap_to_grid(coordinate_col: str, steps_per_degree: int) -> Column:
    return F.floor(F.col(coordinate_col) * steps_per_degree + 0.5) / steps_per_degree
