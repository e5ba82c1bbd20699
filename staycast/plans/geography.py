"""Geospatial enrichment pipeline: coast points, elevations and the property feature table."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.concurrency import run_jobs
from staycast.functions.codes import CODE_COLUMN
from staycast.functions.geo import haversine_km
from staycast.operators import coast_search, coastline, elevation
from staycast.operators.coast_search import COAST_COLUMNS
from staycast.operators.grids import location_coords, vertex_coords
from staycast.operators.rows import filter_countries
from staycast.plans.ingest import store_elevation_grid
from staycast.sources.inputs import Inputs, init_job
from staycast.sources.store import Store

COAST_POINTS = "coast_points"
REGION_COAST_POINTS = "region_coast_points"
ELEVATION_LOCATIONS = "elevation_locations"
GRID_ELEVATIONS = "grid_elevations"
PROPERTIES_WITH_ELEVATION = "properties_with_elevation"
PROPERTIES_WITH_COAST = "properties_with_coast"
PROPERTY_FEATURES = "property_features"

# Countries whose elevations have all been collected.
FINISHED_COUNTRIES = ("IT", "AT", "BE", "BQ", "CH", "CW", "CZ", "DE", "DK", "ES")

_LOCATION = (CODE_COLUMN, "latitude", "longitude")
_MODEL_COLUMNS = (
    CODE_COLUMN,
    "row_no",
    "country",
    "accommodation_type",
    "number_of_persons",
    "bedroom_count",
    "bathroom_count",
    "has_wifi",
    "has_pool",
    "has_private_pool",
    "has_shared_pool",
    "latitude",
    "longitude",
    "price",
    "total2017",
    "total2018",
    "total2019",
    "max_total",
    "weeks_in_2019",
    "elevation",
    *COAST_COLUMNS,
)


def from_stored_stages(inputs: Inputs, store: Store) -> Inputs:
    """Return inputs that read the ingested tables and property feature table from the store, where available.

    With the feature table, jobs join elevation and coast columns by code and need no API responses or coastline.
    """
    inputs = inputs.ingested_into(store)
    if not store.has(PROPERTY_FEATURES):
        return inputs
    features = store.read(PROPERTY_FEATURES)
    return inputs.using(
        accommodations=features.drop("elevation", *COAST_COLUMNS),
        **{PROPERTY_FEATURES: features},
    )


def with_elevation(properties: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``elevation`` from the property feature table if available, otherwise from the API responses."""
    if PROPERTY_FEATURES in inputs.overrides:
        return _join_property_features(properties, inputs, "elevation")
    valid_responses = elevation.filter_valid_responses(inputs["elevation_responses"])
    return elevation.join_elevation(properties, valid_responses).drop("request_id")


def with_coast(properties: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the coast columns from the property feature table if available, otherwise from the coastline geometry."""
    if PROPERTY_FEATURES in inputs.overrides:
        return _join_property_features(properties, inputs, *COAST_COLUMNS)
    return coast_search.find_nearest_coast(
        properties, coastline.parse_coastline_vertices(inputs["coastline_shapes"])
    )


def with_geography(properties: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the coast columns and ``elevation`` to any subset of properties, without writing intermediate tables."""
    if PROPERTY_FEATURES in inputs.overrides:
        return _join_property_features(properties, inputs, *COAST_COLUMNS, "elevation")
    return with_elevation(with_coast(properties, inputs), inputs)


def look_up_elevations(
    inputs: Inputs, countries: Collection[str] | None = None
) -> DataFrame:
    """Look up each property's grid cell and elevation, optionally restricted to ``countries``."""
    properties = filter_countries(inputs["accommodations"], countries).select(
        *_LOCATION
    )
    return elevation.look_up_grid_elevation(properties, inputs["elevation_grid"]).drop(
        "latitude", "longitude"
    )


def store_coast_points(inputs: Inputs, store: Store) -> DataFrame:
    """Write one row per vertex of the global coastline."""
    return store.write(
        COAST_POINTS, coastline.parse_coastline_vertices(inputs["coastline_shapes"])
    )


def write_region_coastline(
    points: DataFrame, store: Store, region: coastline.Region = coastline.EUROPE
) -> DataFrame:
    """Write the coast points within ``region``, along with a row count report."""
    region_points = store.write(
        REGION_COAST_POINTS, coastline.clip_to_region(points, region)
    )
    store.write(
        f"reports/{REGION_COAST_POINTS}",
        region_points.agg(F.count("*").alias("points_kept")),
    )
    return region_points


def store_elevations(inputs: Inputs, store: Store) -> DataFrame:
    """Write the valid API responses, then every property with the elevation from its latest valid response."""
    valid_responses = store.write(
        ELEVATION_LOCATIONS,
        elevation.filter_valid_responses(inputs["elevation_responses"]),
    )
    return store.write(
        PROPERTIES_WITH_ELEVATION,
        elevation.join_elevation(inputs["accommodations"], valid_responses),
    )


def enrich_properties(inputs: Inputs, store: Store, resume: bool = False) -> DataFrame:
    """Run the full enrichment pipeline. With ``resume``, reuse intermediate tables that are already stored."""

    def make_stage(
        table: str, build_fn: Callable[[Inputs, Store], DataFrame]
    ) -> Callable[[], DataFrame]:
        return lambda: (
            store.read(table)
            if resume and store.has(table)
            else build_fn(inputs, store)
        )

    points, properties = run_jobs(
        inputs.spark,
        make_stage(COAST_POINTS, store_coast_points),
        make_stage(PROPERTIES_WITH_ELEVATION, store_elevations),
    )
    return store.write(
        PROPERTY_FEATURES,
        coast_search.find_nearest_coast(properties.drop("request_id"), points),
    )


def coastline_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the global coastline geometry and write it as a table of points."""
    return store_coast_points(init_job(spark, data_dir), Store.scratch(spark))


def europe_coastline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coast points within Europe's bounding box."""
    points = coastline.parse_coastline_vertices(
        init_job(spark, data_dir)["coastline_shapes"]
    )
    return write_region_coastline(points, Store.scratch(spark))


def elevation_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each property with the elevation from its latest valid API response."""
    enriched = store_elevations(init_job(spark, data_dir), Store.scratch(spark))
    return enriched.select(*_LOCATION, "request_id", "elevation")


def nearest_coast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's nearest coast point within a 30 km bounding box, and flag whether one exists."""
    inputs = init_job(spark, data_dir)
    enriched = Store.scratch(spark).write(
        PROPERTIES_WITH_COAST, with_coast(inputs["accommodations"], inputs)
    )
    return enriched.select(CODE_COLUMN, *COAST_COLUMNS)


def property_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property feature table from raw properties, elevation responses and coastline geometry."""
    return enrich_properties(init_job(spark, data_dir), Store.scratch(spark)).select(
        *_MODEL_COLUMNS
    )


def coast_points_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's 30 km bounding box with counts of the coast points and shapes inside it."""
    inputs = init_job(spark, data_dir)
    counts = coast_search.count_points_in_range(
        inputs["accommodations"].select(*_LOCATION), inputs["coastline_shapes"]
    )
    return counts.drop("latitude", "longitude")


def property_coast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every coast point in each property's 30 km bounding box, with its distance from the property."""
    inputs = init_job(spark, data_dir)
    points = coastline.parse_coastline_vertices(inputs["coastline_shapes"])
    return coast_search.find_points_in_range(
        inputs["accommodations"].select(*_LOCATION), points
    ).select(
        CODE_COLUMN,
        "shape_id",
        "vertex_no",
        F.col("vertex_lon").alias("longitude"),
        F.col("vertex_lat").alias("latitude"),
        haversine_km(*location_coords(), *vertex_coords()).alias("distance_km"),
    )


def approx_coast_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each property's distance to the coast, with no limit on the search radius."""
    inputs = init_job(spark, data_dir)
    points = coastline.parse_coastline_vertices(inputs["coastline_shapes"])
    distances = coast_search.estimate_coast_distance(
        inputs["accommodations"].select(*_LOCATION), points
    )
    return distances.drop("latitude", "longitude")


def grid_elevation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up elevations in the elevation grid, avoiding one API request per property."""
    return look_up_elevations(init_job(spark, data_dir))


def tiled_elevation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the elevation grid as tiles, then look up each property's elevation, reading only the required tiles."""
    inputs = init_job(spark, data_dir)
    store = Store.scratch(spark)
    store_elevation_grid(inputs["elevation_grid"], store)
    return look_up_elevations(inputs.ingested_into(store))


def elevation_lookup_status(
    spark: SparkSession,
    data_dir: str,
    finished_countries: Collection[str] = FINISHED_COUNTRIES,
) -> DataFrame:
    """Report elevation lookup progress, so an interrupted run can resume with only the pending properties."""
    inputs = init_job(spark, data_dir)
    properties = filter_countries(inputs["accommodations"], exclude=finished_countries)
    responses = filter_countries(
        inputs["elevation_responses"], exclude=finished_countries
    )
    return elevation.get_lookup_status(properties, responses)


def _join_property_features(
    rows: DataFrame, inputs: Inputs, *columns: str
) -> DataFrame:
    return rows.join(
        inputs[PROPERTY_FEATURES].select(CODE_COLUMN, *columns), CODE_COLUMN, "left"
    )
