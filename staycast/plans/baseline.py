"""Seasonal baseline for the weekly models, and model-agnostic forecast error reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.errors import ZeroActualPolicy
from staycast.operators import baselines, evaluation
from staycast.operators.panel import ROW_KEY
from staycast.operators.rows import drill_down
from staycast.plans.panel import TARGETS, modelling_rows
from staycast.sources.inputs import init_job
from staycast.sources.scratch import materialize

CURVE_COLUMNS = (
    "revenue",
    "predicted_revenue",
    "occupancy",
    "predicted_occupancy",
    "availability",
)


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each open week from historical means by country, accommodation type and week number."""
    return _build_forecast(
        spark, data_dir, *ROW_KEY, "accommodation_type", "availability"
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast week's error, plus its relative error and ratio under every ``ZeroActualPolicy``."""
    forecast = _build_forecast(spark, data_dir, *ROW_KEY)
    for policy in ZeroActualPolicy:
        forecast = evaluation.add_prediction_errors(
            forecast, "predicted_revenue", "revenue", policy, f"_{policy.value}"
        )
    metric_columns = [
        f"{metric}_{policy.value}"
        for metric in ("rel_error", "ratio")
        for policy in ZeroActualPolicy
    ]
    return forecast.select(
        *ROW_KEY, "revenue", "predicted_revenue", "error", *metric_columns
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the weekly forecast per country and target."""
    return evaluation.compute_metrics_per_target(
        _build_forecast(spark, data_dir), TARGETS, ["country"]
    )


def seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums and means of actual and predicted revenue and occupancy per country and week number."""
    return evaluation.compute_seasonal_curve(
        _build_forecast(spark, data_dir, "availability"), CURVE_COLUMNS, ["country"]
    )


def annual_revenue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly forecasts by property and year and compare them with actual revenue."""
    return evaluation.compute_annual_ratios(
        _build_forecast(spark, data_dir, CODE_COLUMN), "revenue"
    )


def property_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual and predicted revenue per property and week number."""
    return evaluation.compute_property_totals(
        _build_forecast(spark, data_dir, CODE_COLUMN),
        "revenue",
        ["country"],
        per_week=True,
    )


def large_error_weeks(
    spark: SparkSession, data_dir: str, min_error: float = 1000
) -> DataFrame:
    """Return the weeks whose absolute revenue error exceeds ``min_error``, for inspection."""
    errors = evaluation.add_prediction_errors(
        _build_forecast(spark, data_dir, *ROW_KEY), "predicted_revenue", "revenue"
    )
    large_errors = drill_down(errors, where=F.abs("error") > min_error)
    return large_errors.select(
        *ROW_KEY, "revenue", "predicted_revenue", "error", "ratio"
    )


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of weekly revenue errors and ratios per country, using 1000 equal-width bins."""
    return evaluation.compute_error_histograms(
        _build_forecast(spark, data_dir), "revenue", ["country"]
    ).drop("bin_low")


def seasonal_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal occupancy index per country, controlling for the changing mix of open properties."""
    weeks = modelling_rows(init_job(spark, data_dir)).select(
        "country", CODE_COLUMN, "week", "occupancy"
    )
    return baselines.fit_seasonal_index(materialize(weeks))


def _build_forecast(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the baseline forecast with extra ``columns``. The input is materialized because it is read twice."""
    selected_columns = dict.fromkeys(
        (*columns, *baselines.PEER_GROUP, "year", *TARGETS)
    )
    return baselines.predict_seasonal_baseline(
        materialize(modelling_rows(init_job(spark, data_dir)).select(*selected_columns))
    )
