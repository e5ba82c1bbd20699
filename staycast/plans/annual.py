"""Training cohort for the annual models, and evaluation reports for the list-price baseline."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.concurrency import run_jobs
from staycast.functions.codes import CODE_COLUMN
from staycast.functions.errors import ZeroActualPolicy
from staycast.models.features import ANNUAL
from staycast.operators import evaluation, outliers, profile, splits
from staycast.operators.baselines import predict_list_price_baseline
from staycast.operators.rows import fill_with_sentinels
from staycast.plans.geography import with_geography
from staycast.sources.inputs import Inputs, init_job
from staycast.sources.scratch import materialize
from staycast.sources.store import Store

ANNUAL_TRAIN = "annual_train"
ANNUAL_HOLDOUT = "annual_holdout"
ANOMALIES = "anomalies"

FILE_ORDER = ("row_no", CODE_COLUMN)
HOLDOUT_SIZE = 80
FOLDS = 10

# Sentinel distance in km that the annual models use for properties with no nearby coast.
INLAND_DISTANCE = 1000

_COUNTRY = ["country"]


def filter_listed_properties(properties: DataFrame) -> DataFrame:
    """Keep properties that were listed in 2019 and have a non-null country and 2019 revenue total."""
    return properties.where(
        F.col("country").isNotNull()
        & (F.col("weeks_in_2019") > 0)
        & F.col("total2019").isNotNull()
    )


def build_cohort_and_bounds(properties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the listed properties with a ``holdout`` flag, and outlier bounds computed on training rows only."""
    cohort = _assign_holdout(properties)
    return cohort, outliers.compute_outlier_bounds(
        cohort.where(~F.col("holdout")), "total2019", _COUNTRY
    )


def build_cohort(properties: DataFrame) -> DataFrame:
    """Return the listed properties with a ``holdout`` flag and their clipped 2019 revenue as ``target``."""
    return outliers.clip_outliers(
        *build_cohort_and_bounds(properties), "total2019", "target", _COUNTRY
    )


def build_training_table(
    inputs: Inputs, countries: Collection[str] | None = None
) -> DataFrame:
    """Build the cohort's training table with the annual features, ``target`` and ``holdout``."""
    properties = inputs["accommodations"]
    if countries is not None:
        properties = properties.where(F.col("country").isin(list(countries)))
    cohort, geography = run_jobs(
        inputs.spark,
        lambda: build_cohort(properties),
        lambda: materialize(
            with_geography(
                filter_listed_properties(properties).select(
                    CODE_COLUMN, "latitude", "longitude"
                ),
                inputs,
            )
        ),
    )
    enriched = fill_with_sentinels(
        cohort.join(geography, CODE_COLUMN), {"distance_from_coast": INLAND_DISTANCE}
    )
    return materialize(
        enriched.select("country", CODE_COLUMN, *ANNUAL.names, "target", "holdout")
    )


def annual_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties listed in 2019, with a tail holdout per country and revenue outliers clipped."""
    cohort = build_cohort(init_job(spark, data_dir)["accommodations"])
    return cohort.select(
        "country",
        CODE_COLUMN,
        "weeks_in_2019",
        "price",
        "total2019",
        "target",
        "holdout",
    )


def annual_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annual training and holdout tables and return their union."""
    dataset = build_training_table(init_job(spark, data_dir))
    store = Store.scratch(spark)
    train, holdout = run_jobs(
        spark,
        lambda: store.write_countries(ANNUAL_TRAIN, dataset.where(~F.col("holdout"))),
        lambda: store.write_countries(ANNUAL_HOLDOUT, dataset.where("holdout")),
    )
    return train.unionByName(holdout)


def annual_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clipping bounds and outlier counts for annual revenue per country."""
    cohort, bounds = build_cohort_and_bounds(
        init_job(spark, data_dir)["accommodations"]
    )
    report = outliers.build_outlier_report(cohort, bounds, "total2019", _COUNTRY)
    outlier_share = (F.col("n_below") + F.col("n_above")) / F.col("n_values")
    return report.withColumn("outlier_share", outlier_share).withColumnRenamed(
        "n_values", "n_properties"
    )


def annual_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country summary statistics of the annual revenue target in the training set."""
    summary = profile.compute_summary_stats(
        annual_cohort(spark, data_dir).where(~F.col("holdout")), "target", _COUNTRY
    )
    column_renames = {
        stat: f"{stat}_target" for stat in ("min", "max", "mean", "median", "std")
    }
    return summary.withColumnsRenamed({"n_values": "n_properties", **column_renames})


def annual_fold_assignment(
    spark: SparkSession, data_dir: str, seed: int = splits.FOLD_SEED
) -> DataFrame:
    """Randomly assign each country's training properties to ten equal-sized cross-validation folds."""
    cohort = _assign_holdout(init_job(spark, data_dir)["accommodations"])
    train = cohort.where(~F.col("holdout")).select("country", CODE_COLUMN)
    return splits.assign_equal_folds(
        train, CODE_COLUMN, FOLDS, _COUNTRY, seed
    ).withColumnRenamed("group_size", "n_properties")


def annual_hit_rates(
    spark: SparkSession, data_dir: str, error_threshold: float = 3000
) -> DataFrame:
    """Compute per-country rates of list-price forecasts within 30%, 50% or ``error_threshold`` of actual revenue."""
    scored = _build_list_price_forecast(init_job(spark, data_dir))
    hit_conditions = {
        "within_30": F.col("ratio").between(0.7, 1.3),
        "within_50": F.col("ratio").between(0.5, 1.5),
        "under_threshold": F.abs("error") < error_threshold,
    }
    ratio_stats = profile.compute_summary_stats(scored, "ratio", _COUNTRY).select(
        "country",
        *[F.col(stat).alias(f"{stat}_ratio") for stat in ("mean", "median", "std")],
    )
    hit_rates = evaluation.compute_hit_rates(
        scored, hit_conditions, _COUNTRY
    ).withColumnRenamed("n_rows", "n_properties")
    return hit_rates.join(ratio_stats, "country")


def annual_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the list-price forecast's ratios and relative errors per country."""
    scored = _build_list_price_forecast(init_job(spark, data_dir))
    quantiles = profile.compute_quantile_table(scored, ["ratio", "rel_error"], _COUNTRY)
    return quantiles.withColumnRenamed("n_values", "n_properties")


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the properties whose list-price forecast is more than twice their actual revenue."""
    inputs = init_job(spark, data_dir)
    anomalies = evaluation.find_anomalies(
        _build_list_price_forecast(inputs), inputs["accommodations"]
    )
    return Store.scratch(spark).write(ANOMALIES, anomalies)


def actual_vs_predicted_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute histograms of actual annual revenue and the list-price forecast per country."""
    scored = _build_list_price_forecast(init_job(spark, data_dir)).withColumnRenamed(
        "target", "actual"
    )
    return profile.compute_histogram(
        scored, ["actual", "predicted"], bins, _COUNTRY, label="series"
    ).drop("bin_low")


def annual_error_histograms(
    spark: SparkSession, data_dir: str, bins: int = 2000
) -> DataFrame:
    """Compute histograms of the list-price forecast's ratios and relative errors per country."""
    return profile.compute_histogram(
        _build_list_price_forecast(init_job(spark, data_dir)),
        ["ratio", "rel_error"],
        bins,
        _COUNTRY,
    )


def _assign_holdout(properties: DataFrame) -> DataFrame:
    return splits.assign_tail_holdout(
        filter_listed_properties(properties), HOLDOUT_SIZE, FILE_ORDER, _COUNTRY
    )


def _build_list_price_forecast(inputs: Inputs) -> DataFrame:
    scored = predict_list_price_baseline(build_cohort(inputs["accommodations"]))
    return evaluation.add_prediction_errors(
        scored, "predicted", "target", ZeroActualPolicy.ZERO
    )
