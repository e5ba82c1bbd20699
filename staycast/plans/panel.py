"""Weekly panel pipeline, from raw exports to stored train and test sets, with reports on each stage.

Passing ``countries=None`` selects all countries. Countries are processed in a single query plan, not sequentially.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN, extract_country
from staycast.models.features import (
    MISSING_VALUE,
    WEEKLY,
    WEEKLY_EXTENDED,
    FeatureSet,
    build_category_dictionary,
)
from staycast.operators import panel, quality, splits, stays
from staycast.operators.panel import METRIC_COLUMNS, ROW_KEY
from staycast.operators.rows import fill_with_sentinels, filter_countries
from staycast.plans.geography import with_coast, with_elevation, with_geography
from staycast.plans.ingest import store_availability
from staycast.session import MAX_OPEN_FILES_KEY
from staycast.sources.inputs import Inputs, init_job
from staycast.sources.scratch import materialize
from staycast.sources.store import Store, get_subtable_name

NIGHTS = "booking_nights"
PANEL = "panel"
CORRUPT_ROWS = "corrupt_rows"
CLEANED_PANEL = "cleaned_panel"
BOOKED_PANEL = "booked_panel"
CLEAN_BOOKED_ROWS = "clean_booked_rows"
SPLIT = "split"
TRAIN = get_subtable_name(SPLIT, "train")
TEST = get_subtable_name(SPLIT, "test")
FEATURE_DICTIONARY = "feature_dictionary"

TARGETS = ("revenue", "occupancy")

Countries = Collection[str] | None
Enrichment = Callable[[DataFrame, Inputs], DataFrame]

_GEOGRAPHY = ("elevation", "if_near_coast", "distance_from_coast")
_ATTRIBUTES = (
    "accommodation_type",
    "number_of_persons",
    "bedroom_count",
    "bathroom_count",
    "has_wifi",
    "has_pool",
    "latitude",
    "longitude",
    "price",
    "total2018",
    "total2019",
)
PANEL_COLUMNS = (*ROW_KEY, "availability", *METRIC_COLUMNS, *_ATTRIBUTES)
_QUARANTINE_COLUMNS = (
    *ROW_KEY,
    "reason",
    "availability",
    *TARGETS,
    "total2018",
    "total2019",
)

_BOOKINGS_PER_TASK = 250_000


def build_model_properties(
    inputs: Inputs, enrich: Enrichment, countries: Countries = None
) -> DataFrame:
    """Return properties with the attributes used by weekly models and the geographic features added by ``enrich``.

    For inland properties, ``distance_from_coast`` is set to ``MISSING_VALUE`` in both training and scoring.
    """
    enriched_df = enrich(filter_countries(inputs["accommodations"], countries), inputs)
    geo_columns = [name for name in _GEOGRAPHY if name in enriched_df.columns]
    if "distance_from_coast" in geo_columns:
        enriched_df = fill_with_sentinels(
            enriched_df, {"distance_from_coast": MISSING_VALUE}
        )
    return materialize(
        enriched_df.select(CODE_COLUMN, "country", *_ATTRIBUTES, *geo_columns)
    )


def plan_weekly_panel(
    inputs: Inputs, countries: Countries = None, properties: DataFrame | None = None
) -> DataFrame:
    """Build the weekly panel lazily, with attributes from ``properties`` (default: the raw accommodations)."""
    return panel.build_weekly_panel(*_load_panel_sources(inputs, countries, properties))


def booked_panel(
    inputs: Inputs, countries: Countries = None, properties: DataFrame | None = None
) -> DataFrame:
    """Build the booked-weeks panel lazily."""
    return panel.build_booked_weeks_panel(
        *_load_panel_sources(inputs, countries, properties)
    )


def modelling_rows(
    inputs: Inputs, countries: Countries = None, properties: DataFrame | None = None
) -> DataFrame:
    """Return a lazy DataFrame of clean panel rows from past years with non-zero availability."""
    return quality.filter_modelling_rows(
        plan_weekly_panel(inputs, countries, properties)
    )


def build_panel(inputs: Inputs, store: Store, countries: Countries = None) -> DataFrame:
    """Overwrite the booking nights and panel for the given countries and return the panel.

    Unless availability is already bucketed and sorted, a sort-merge join sorts the weekly rows by property before the
    attributes widen them. Each property's repeated attributes are then contiguous and compress well on disk and in
    later shuffles.
    """
    properties = inputs["accommodations"]
    if not inputs.is_bucketed("weekly_availability", stays.WEEK_KEY):
        properties = properties.hint("merge")
    tables = {
        NIGHTS: _build_booking_nights(inputs, countries),
        PANEL: plan_weekly_panel(inputs, countries, properties),
    }
    return store.write_countries_together(tables, countries)[-1]


def write_nights(
    inputs: Inputs, store: Store, countries: Countries = None
) -> DataFrame:
    """Overwrite only the booking nights for the given countries."""
    return store.write_countries(
        NIGHTS, _build_booking_nights(inputs, countries), countries
    )


def build_missing_panels(
    inputs: Inputs, store: Store, countries: Countries = None
) -> set[str]:
    """Build panels only for countries whose stored panel is missing or incomplete, and return those countries."""
    finished = store.finished_countries(PANEL)
    if not finished:
        build_panel(inputs, store, countries)
        return store.finished_countries(PANEL)
    missing = (
        set(_list_countries_with_data(inputs) if countries is None else countries)
        - finished
    )
    if missing:
        build_panel(inputs, store, missing)
    return missing


def write_corrupt_rows(
    rows: DataFrame, store: Store, countries: Countries = None
) -> DataFrame:
    """Write a panel's corrupt rows with all their columns, once per ``reason``."""
    return store.write_countries(
        CORRUPT_ROWS, quality.find_corrupt_rows(rows), countries
    )


def write_booked_panel(
    inputs: Inputs,
    store: Store,
    countries: Countries = None,
    properties: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the booked-weeks panel, flagged with ``is_clean``, and its clean subset."""
    booked_df = booked_panel(inputs, countries, properties)
    geo_columns = [name for name in _GEOGRAPHY if name in booked_df.columns]
    flagged_df = booked_df.select(
        *PANEL_COLUMNS,
        *geo_columns,
        quality.is_clean(quality.BOOKED_WEEK_RULES).alias("is_clean"),
    )
    stored_df = store.write_countries(BOOKED_PANEL, flagged_df, countries)
    return stored_df, store.write_countries(
        CLEAN_BOOKED_ROWS, stored_df.where("is_clean").drop("is_clean"), countries
    )


def export_train_test(
    weeks: DataFrame,
    store: Store,
    countries: Countries = None,
    seed: int = splits.TRAIN_TEST_SEED,
    features: FeatureSet = WEEKLY,
) -> tuple[DataFrame, DataFrame]:
    """Split modelling rows by property, write the train and test sets in one pass, and return both."""
    split_df = splits.assign_group_split(
        weeks.select(*dict.fromkeys((*ROW_KEY, *features.names, *TARGETS))), seed=seed
    )
    train_df, test_df = store.write_countries_divided(
        SPLIT, split_df, "side", ("train", "test"), countries
    )
    return train_df, test_df


def prepare_train_test(
    inputs: Inputs, store: Store, seed: int = splits.TRAIN_TEST_SEED
) -> tuple[DataFrame, DataFrame]:
    """Run ``export_train_test`` directly from the raw exports, without storing intermediate stages."""
    weeks = modelling_rows(
        inputs, properties=build_model_properties(inputs, with_elevation)
    )
    return export_train_test(weeks, store, seed=seed)


def weekly_panel_build(
    spark: SparkSession, data_dir: str, countries: Countries = None
) -> DataFrame:
    """Write and return the property-by-week panel of revenue, occupancy, availability and attributes."""
    return build_panel(
        init_job(spark, data_dir), Store.scratch(spark), countries
    ).select(*PANEL_COLUMNS)


def bucketed_weekly_panel(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Build the weekly panel after writing availability in sorted buckets, so the join does not shuffle it.

    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    inputs = init_job(spark, data_dir)
    store = Store.scratch(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_availability(inputs["weekly_availability"], store, buckets)
    return plan_weekly_panel(inputs.ingested_into(store)).select(*PANEL_COLUMNS)


def panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return panel rows that violate a business rule, with one row per violation."""
    quarantined_df = write_corrupt_rows(
        plan_weekly_panel(init_job(spark, data_dir)), Store.scratch(spark)
    )
    return quarantined_df.select(*_QUARANTINE_COLUMNS)


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel with corrupt rows removed and elevation and coast features added."""
    inputs = init_job(spark, data_dir)
    clean_df = quality.filter_clean_rows(
        plan_weekly_panel(
            inputs, properties=build_model_properties(inputs, with_geography)
        )
    )
    return Store.scratch(spark).write_countries(CLEANED_PANEL, clean_df)


def booked_weeks_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the booked-weeks panel for known properties, with an ``is_clean`` flag."""
    return write_booked_panel(init_job(spark, data_dir), Store.scratch(spark))[0]


def booked_weeks_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid booked weeks of known properties, with one row per business rule violation."""
    booked_df = booked_panel(init_job(spark, data_dir))
    quarantined_df = Store.scratch(spark).write_countries(
        CORRUPT_ROWS, quality.find_corrupt_rows(booked_df, quality.BOOKED_WEEK_RULES)
    )
    return quarantined_df.select(*_QUARANTINE_COLUMNS)


def train_test_export(
    spark: SparkSession, data_dir: str, seed: int = splits.TRAIN_TEST_SEED
) -> DataFrame:
    """Write past years' available weeks as train and test sets with disjoint properties, and return their union."""
    train_df, test_df = prepare_train_test(
        init_job(spark, data_dir), Store.scratch(spark), seed
    )
    return train_df.unionByName(test_df)


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label modelling rows as test by property, then split the rest into validation and fit at row level."""
    split_df = splits.assign_validation_split(
        splits.assign_group_split(modelling_rows(init_job(spark, data_dir))), "line_id"
    )
    role = (
        F.when(F.col("side") == "test", "test")
        .when(F.col("validation"), "validation")
        .otherwise("fit")
    )
    return split_df.select(*ROW_KEY, role.alias("split_role"))


def split_leakage_audit(
    spark: SparkSession, data_dir: str, test_year: int = 2019
) -> DataFrame:
    """Report train/test sizes and property overlap for the by-property and by-year splits."""
    split_labels = F.create_map(
        F.lit("by_property"),
        splits.train_test_label(),
        F.lit("by_year"),
        F.when(F.col("year") < test_year, "train").otherwise("test"),
    )
    weeks = modelling_rows(init_job(spark, data_dir))
    split_df = weeks.select(
        "country", CODE_COLUMN, F.explode(split_labels).alias("split_name", "side")
    )
    return splits.audit_split(split_df, ["country", "split_name"])


def panel_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows each cleaning rule removes per country and year, with means as a sanity check."""
    panel_df = plan_weekly_panel(init_job(spark, data_dir))
    return quality.summarize_quality(panel_df, ["country", "year"]).drop(
        "no_availability"
    )


def listed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of listed weeks and the mean availability per property."""
    return panel.listed_weeks(init_job(spark, data_dir)["weekly_availability"])


def coastal_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, occupancy and revenue per night by country and week for coastal and inland properties."""
    inputs = init_job(spark, data_dir)
    return (
        modelling_rows(inputs, properties=build_model_properties(inputs, with_coast))
        .groupBy("country", "if_near_coast", "week")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(CODE_COLUMN).alias("properties"),
            F.avg("revenue").alias("mean_revenue"),
            F.avg("occupancy").alias("mean_occupancy"),
            F.try_divide(F.sum("revenue"), F.sum("days_booked")).alias(
                "revenue_per_night"
            ),
        )
    )


def weekly_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dictionary of categorical feature values for each country."""
    inputs = init_job(spark, data_dir)
    weeks = modelling_rows(
        inputs, properties=build_model_properties(inputs, with_coast)
    )
    return Store.scratch(spark).write(
        FEATURE_DICTIONARY, build_category_dictionary(weeks, WEEKLY_EXTENDED)
    )


def _build_booking_nights(inputs: Inputs, countries: Countries) -> DataFrame:
    return stays.explode_booking_nights(
        _repartition_by_country_range(filter_countries(inputs["bookings"], countries))
    )


def _repartition_by_country_range(bookings: DataFrame) -> DataFrame:
    """Range-partition large booking inputs by country if one file per country would hit a task's open-file limit.

    A task that hits the limit falls back to sorting its remaining exploded night rows, which are many times larger
    than the source bookings.
    """
    spark = bookings.sparkSession
    n_countries, n_rows = (
        bookings.groupBy(extract_country())
        .count()
        .agg(F.count("*"), F.sum("count"))
        .first()
    )
    if (
        n_countries < int(spark.conf.get(MAX_OPEN_FILES_KEY))
        or (n_rows or 0) <= _BOOKINGS_PER_TASK
    ):
        return bookings
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _BOOKINGS_PER_TASK)
    )
    return bookings.repartitionByRange(
        n_partitions, extract_country(), "booking_id", CODE_COLUMN
    )


def _load_panel_sources(
    inputs: Inputs, countries: Countries, properties: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame, bool]:
    performance = stays.weekly_performance(
        filter_countries(inputs["bookings"], countries), inputs["week_calendar"]
    )
    availability = filter_countries(inputs["weekly_availability"], countries)
    properties = inputs["accommodations"] if properties is None else properties
    is_bucketed = inputs.is_bucketed("weekly_availability", stays.WEEK_KEY)
    return (
        performance,
        availability,
        filter_countries(properties, countries),
        is_bucketed,
    )


def _list_countries_with_data(inputs: Inputs) -> list[str]:
    booked_df = stays.split_stays_by_week(
        inputs["bookings"], inputs["week_calendar"]
    ).select("country")
    listed_df = inputs["weekly_availability"].select(extract_country())
    return [row.country for row in booked_df.union(listed_df).distinct().collect()]
