"""Data profiling reports for the property table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.codes import extract_country
from staycast.operators import profile
from staycast.plans.annual import filter_listed_properties
from staycast.plans.geography import with_geography
from staycast.sources.inputs import init_job
from staycast.sources.scratch import materialize

CORRELATED_COLUMNS = (
    "accommodation_type",
    "total2017",
    "elevation",
    "distance_from_coast",
    "if_near_coast",
    "number_of_persons",
    "bedroom_count",
    "bathroom_count",
    "has_wifi",
    "has_pool",
    "has_private_pool",
)
BINNED_COLUMNS = (
    "bathroom_count",
    "bedroom_count",
    "elevation",
    "number_of_persons",
    "distance_from_coast",
    "total2019",
    "weeks_in_2019",
)

# House, flat and villa.
ACCOMMODATION_TYPES = (1, 2, 3)


def property_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the property columns that contain nulls, per country."""
    return profile.profile_nulls(
        init_job(spark, data_dir)["accommodations"], ["country"]
    )


def country_property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count properties per country: total, coastal, missing elevation, zero revenue and mismatched country code."""
    inputs = init_job(spark, data_dir)
    is_coastal = F.col("if_near_coast") == 1
    conditions = {
        "coastal": is_coastal,
        "coastal_never_earned": is_coastal & (F.col("max_total") == 0),
        "without_elevation": F.col("elevation").isNull(),
        "offered_without_revenue": (F.col("total2019") == 0)
        & ~F.col("weeks_in_2019").eqNullSafe(0),
        "code_mismatches": ~extract_country().eqNullSafe(F.col("country")),
    }
    counts = profile.count_rows_and_keys(
        with_geography(inputs["accommodations"], inputs), ["country"], conditions
    )
    return counts.withColumnRenamed("n_rows", "properties")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between property features and past revenue, per country."""
    inputs = init_job(spark, data_dir)
    properties = with_geography(
        inputs["accommodations"].where(F.col("country").isNotNull()), inputs
    )
    return profile.compute_correlation_matrix(
        properties, CORRELATED_COLUMNS, ["country"]
    )


def feature_histograms_by_type(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute histograms of the annual model's inputs per country and accommodation type."""
    inputs = init_job(spark, data_dir)
    group_columns = ["country", "accommodation_type"]
    filtered_df = filter_listed_properties(inputs["accommodations"]).where(
        F.col("accommodation_type").isin(*ACCOMMODATION_TYPES)
    )
    properties = materialize(
        with_geography(filtered_df, inputs).select(*group_columns, *BINNED_COLUMNS)
    )
    counts = profile.compute_histogram(
        properties, BINNED_COLUMNS, bins, group_columns, label="feature"
    )
    return counts.select(*group_columns, "feature", "bin", "bin_low", "n_values")
