"""Look up property elevations from stored API responses or an elevation grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN, extract_country
from staycast.functions.geo import is_valid_coordinate
from staycast.functions.numbers import null_to_zero
from staycast.functions.replies import parse_elevation
from staycast.operators.rows import join_group_stats
from staycast.sources.scratch import materialize

# The elevation model has a resolution of three arcseconds.
CELLS_PER_DEGREE = 1200

# Stored grids are partitioned into square tiles with this many cells per side (one degree in that model).
TILE, TILE_CELLS = "tile", 1200

_CELL_KEY = ("lat_idx", "lon_idx")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with its parsed ``elevation``, which is null for invalid responses."""
    return responses.withColumn("elevation", parse_elevation("body")).drop("body")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse the responses and keep those with a non-null ``elevation``."""
    return parse_responses(responses).where(F.col("elevation").isNotNull())


def join_elevation(properties: DataFrame, valid_responses: DataFrame) -> DataFrame:
    """Add each property's latest ``request_id`` and ``elevation`` from the output of ``filter_valid_responses``."""
    latest_responses = valid_responses.groupBy(CODE_COLUMN).agg(
        F.max("request_id").alias("request_id"),
        F.max_by("elevation", "request_id").alias("elevation"),
    )
    return properties.join(latest_responses, CODE_COLUMN, "left")


def get_lookup_status(properties: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each property's lookup status: ``done``, ``failed`` (all requests failed) or ``never_asked``."""
    request_stats = (
        parse_responses(responses)
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n_requests"),
            F.count("elevation").alias("n_usable"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    status = (
        F.when(F.col("n_usable") > 0, "done")
        .when(F.col("n_usable") == 0, "failed")
        .otherwise("never_asked")
    )
    return properties.join(request_stats, CODE_COLUMN, "left").select(
        extract_country().alias("country"),
        CODE_COLUMN,
        status.alias("status"),
        null_to_zero("n_requests").alias("n_requests"),
        null_to_zero(F.col("n_requests") - F.col("n_usable")).alias("n_failed"),
        "last_requested_at",
    )


def partition_by_tile(grid: DataFrame) -> DataFrame:
    """Deduplicate grid cells and repartition by ``tile``. Each tile (at most 1.44 million cells) goes to one task."""
    cells = (
        grid.groupBy(*_CELL_KEY)
        .agg(F.max("elevation").alias("elevation"))
        .withColumn(TILE, _tile_id())
    )
    return cells.repartition(TILE).sortWithinPartitions(TILE, *_CELL_KEY)


def look_up_grid_elevation(
    properties: DataFrame, grid: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Add each property's grid cell, an ``in_grid`` flag and the cell's ``elevation``.

    If the stored grid is partitioned by ``tile``, dynamic partition pruning skips tiles with no properties.
    The required tile IDs are broadcast to enable this; there are only about 65,000 tiles worldwide.
    """
    is_located = is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    cell_columns = {
        index_col: F.when(
            is_located,
            F.floor(F.col(coordinate_col) * cells_per_degree + 0.5).cast("int"),
        )
        for index_col, coordinate_col in zip(_CELL_KEY, ("latitude", "longitude"))
    }
    indexed_properties = properties.withColumns(cell_columns)
    required_cells = materialize(indexed_properties.select(*cell_columns).distinct())
    if TILE in grid.columns:
        # Dynamic partition pruning requires a selective predicate, such as a comparison, on the filtering side.
        tiles = (
            required_cells.where(F.abs("lat_idx") <= 90 * cells_per_degree)
            .select(_tile_id().alias(TILE))
            .distinct()
        )
        grid = grid.join(F.broadcast(tiles), TILE, "left_semi")
    # The grid is far larger than the set of required cells, so filter it before deduplicating.
    matched_cells = grid.join(required_cells, list(cell_columns), "left_semi")
    elevations = matched_cells.groupBy(*cell_columns).agg(
        F.lit(True).alias("in_grid"), F.max("elevation").alias("elevation")
    )
    return join_group_stats(
        indexed_properties, elevations, list(cell_columns)
    ).withColumn("in_grid", F.col("in_grid").isNotNull())


def _tile_id() -> Column:
    """Build a tile's ID from its south-west corner, e.g. ``47_-8``."""
    return F.concat_ws(
        "_", *[F.floor(F.col(index_col) / TILE_CELLS) for index_col in _CELL_KEY]
    )
