"""Parse coastline WKT geometries into a table of points."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WKT_MARKUP_PATTERN = r"""MULTILINESTRING|[()'"]"""
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_VERTEX_PATTERN = rf"\A\s*({_NUMBER_PATTERN})\s+({_NUMBER_PATTERN})\s*\z"


class Corner(NamedTuple):
    longitude: float
    latitude: float


class Region(NamedTuple):
    top_left: Corner
    top_right: Corner
    bottom_left: Corner
    bottom_right: Corner


# Corners of the European region where the business rents out properties.
EUROPE = Region(
    top_left=Corner(-10.584508, 71.233180),
    top_right=Corner(31.264335, 71.147963),
    bottom_left=Corner(-11.453524, 36.080757),
    bottom_right=Corner(31.440117, 36.073787),
)


def parse_coastline_vertices(shapes: DataFrame) -> DataFrame:
    """Explode each shape's ``wkt`` into one row per vertex, with ``vertex_no``, ``longitude`` and ``latitude``.

    The WKT is split on commas. Tokens that are not coordinate pairs, such as the end of a truncated
    string, are dropped but still count towards ``vertex_no``.
    """
    tokens = F.split(F.regexp_replace("wkt", _WKT_MARKUP_PATTERN, ""), ",")
    shape_columns = shapes.drop("wkt").columns
    return (
        shapes.select(*shape_columns, F.posexplode(tokens).alias("position", "piece"))
        .where(F.col("piece").rlike(_VERTEX_PATTERN))
        .select(
            *shape_columns,
            (F.col("position") + 1).alias("vertex_no"),
            F.regexp_extract("piece", _VERTEX_PATTERN, 1)
            .try_cast("double")
            .alias("longitude"),
            F.regexp_extract("piece", _VERTEX_PATTERN, 2)
            .try_cast("double")
            .alias("latitude"),
        )
    )


def deduplicate_shapes(shapes: DataFrame) -> DataFrame:
    """Deduplicate shapes by ``wkt``, keeping the lowest ``shape_id`` and the row count as ``copies``."""
    return shapes.groupBy("wkt").agg(
        F.min("shape_id").alias("shape_id"), F.count("*").alias("copies")
    )


def clip_to_region(points: DataFrame, region: Region = EUROPE) -> DataFrame:
    """Keep the points within the inner axis-aligned rectangle of the region's four corners."""
    west = max(region.top_left.longitude, region.bottom_left.longitude)
    east = min(region.top_right.longitude, region.bottom_right.longitude)
    south = max(region.bottom_left.latitude, region.bottom_right.latitude)
    north = min(region.top_left.latitude, region.top_right.latitude)
    return points.where(
        F.col("longitude").between(west, east) & F.col("latitude").between(south, north)
    )
