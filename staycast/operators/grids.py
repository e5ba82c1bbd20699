"""Hierarchical latitude/longitude grids that turn spatial searches into equi-joins on cells.

A search matches *locations* (distinct property coordinates) to coastline *vertices*. Its *frontier*
has one row per location and candidate cell. A grid's *scale* is its resolution in cells per degree.
Scales are powers of two, so every cell nests exactly within its parent.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.geo import Box
from staycast.operators.rows import repartition_by_key
from staycast.sources.scratch import materialize

SPOT = ["latitude", "longitude"]
CELL = ["cell_y", "cell_x"]

# Each grid level subdivides a cell into this many rows and columns.
REFINEMENT = 8

_FINEST_SCALE = 2.0**25


def location_coords() -> tuple[Column, Column]:
    return F.col("latitude"), F.col("longitude")


def vertex_coords() -> tuple[Column, Column]:
    return F.col("vertex_lat"), F.col("vertex_lon")


def pack(box: Box) -> Column:
    """Pack a bounding box into a single struct column."""
    return F.struct(*[bound.alias(side) for side, bound in box._asdict().items()])


def unpack(column: str) -> Box:
    return Box(*[F.col(f"{column}.{side}") for side in Box._fields])


def rename_to_vertex_columns(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed(
        {"latitude": "vertex_lat", "longitude": "vertex_lon"}
    )


def get_distinct_locations(properties: DataFrame) -> DataFrame:
    return repartition_by_key(properties.select(*SPOT).distinct(), F.xxhash64(*SPOT))


def explode_covering_cells(locations: DataFrame, box: Box, scale: float) -> DataFrame:
    """Build the initial frontier, with one row per location and cell that its bounding box overlaps."""
    y_indexes = F.sequence(F.floor(box.south * scale), F.floor(box.north * scale))
    x_indexes = F.sequence(F.floor(box.west * scale), F.floor(box.east * scale))
    return locations.withColumn("cell_y", F.explode(y_indexes)).withColumn(
        "cell_x", F.explode(x_indexes)
    )


def assign_cells(vertices: DataFrame, scale: float | Column) -> DataFrame:
    """Add the key of the grid cell containing each vertex."""
    return vertices.withColumns(
        {
            name: F.floor(coordinate * scale)
            for name, coordinate in zip(CELL, vertex_coords())
        }
    )


def choose_grid_scales(
    vertices: DataFrame, coarsest_scale: float, cell_capacity: int
) -> list[float]:
    """Return scales from ``coarsest_scale`` to the first finer one where no cell exceeds ``cell_capacity``."""
    scales = [coarsest_scale, coarsest_scale * REFINEMENT]
    while scales[-1] < _FINEST_SCALE:
        if (
            assign_cells(vertices, scales[-1])
            .groupBy(*CELL)
            .count()
            .where(F.col("count") > cell_capacity)
            .isEmpty()
        ):
            break
        scales.append(scales[-1] * REFINEMENT)
    return scales


def child_cells(vertices: DataFrame, scales: Sequence[float]) -> list[DataFrame]:
    """Return the non-empty child cells, keyed by parent cell, for each pair of consecutive scales.

    Each row has the ``child`` cell's key, the ``extent`` of its vertices, and one of its southernmost
    vertices as the cell's representative.
    """
    latitude, longitude = vertex_coords()
    extent = Box(F.min(latitude), F.max(latitude), F.min(longitude), F.max(longitude))
    cells = materialize(
        assign_cells(
            vertices.withColumn("scale", F.explode(F.lit(list(scales[1:])))),
            F.col("scale"),
        )
        .groupBy("scale", *CELL)
        .agg(
            pack(extent).alias("extent"),
            F.min(latitude).alias("vertex_lat"),
            F.min_by(longitude, latitude).alias("vertex_lon"),
        )
    ).withColumn("child", F.struct(*CELL))
    return [
        assign_cells(cells.where(F.col("scale") == child).drop("scale"), parent)
        for parent, child in pairwise(scales)
    ]


def expand_frontier(frontier: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each frontier cell with its ``child_cells``, including their extents and representative vertices."""
    return (
        frontier.join(children, CELL)
        .withColumns({name: F.col(f"child.{name}") for name in CELL})
        .drop("child")
    )
