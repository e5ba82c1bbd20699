"""Evaluation reports for scored DataFrames, which pair each target with a ``predicted_<target>`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.errors import ZeroActualPolicy, mae, ratio, relative_error, rmse
from staycast.functions.numbers import sum_or_zero
from staycast.operators.profile import compute_histogram
from staycast.operators.rows import join_group_stats
from staycast.sources.scratch import materialize

ERROR_BINS = 1000


def prediction_of(target: str) -> str:
    return f"predicted_{target}"


def add_prediction_errors(
    scored: DataFrame,
    predicted_col: str,
    actual_col: str,
    zero_policy: ZeroActualPolicy = ZeroActualPolicy.SKIP,
    suffix: str = "",
) -> DataFrame:
    """Add the ``error``, ``rel_error<suffix>`` and ``ratio<suffix>`` columns."""
    predicted = F.col(predicted_col)
    actual = F.col(actual_col)
    return scored.withColumns(
        {
            "error": predicted - actual,
            f"rel_error{suffix}": relative_error(predicted, actual, zero_policy),
            f"ratio{suffix}": ratio(predicted, actual, zero_policy),
        }
    )


def compute_regression_metrics(
    scored: DataFrame,
    predicted_col: str,
    actual_col: str,
    by: Sequence[str],
    zero_policy: ZeroActualPolicy = ZeroActualPolicy.SKIP,
) -> DataFrame:
    """Compute counts, RMSE, MAE, mean signed relative error and mean ratio per group."""
    predicted = F.col(predicted_col)
    actual = F.col(actual_col)
    return scored.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(actual == 0).alias("zero_actuals"),
        F.count_if(predicted == 0).alias("zero_predictions"),
        rmse(predicted, actual).alias("rmse"),
        mae(predicted, actual).alias("mae"),
        F.avg(relative_error(predicted, actual, zero_policy)).alias("mean_rel_error"),
        F.avg(ratio(predicted, actual, zero_policy)).alias("mean_ratio"),
    )


def compute_metrics_per_target(
    scored: DataFrame, targets: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Run ``compute_regression_metrics`` for all targets in one pass, returning one row per group and ``target``."""
    target_structs = [
        F.struct(
            F.lit(target).alias("target"),
            F.col(target).alias("actual"),
            F.col(prediction_of(target)).alias("predicted"),
        )
        for target in targets
    ]
    return compute_regression_metrics(
        scored.select(*by, F.inline(F.array(*target_structs))),
        "predicted",
        "actual",
        [*by, "target"],
    )


def compute_hit_rates(
    df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` per group, plus the count and ``<name>_share`` of rows matching each named condition."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        *[
            F.try_divide(F.count_if(condition), F.count("*")).alias(f"{name}_share")
            for name, condition in conditions.items()
        ],
    )


def compute_seasonal_curve(
    scored: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and each column's sum and mean per group and week number, across all years."""
    return scored.groupBy(*by, "week").agg(
        F.count("*").alias("n_rows"),
        *[sum_or_zero(name).alias(f"{name}_sum") for name in columns],
        *[F.avg(name).alias(f"{name}_mean") for name in columns],
    )


def compute_property_totals(
    scored: DataFrame,
    target: str,
    by: Sequence[str],
    per_week: bool = False,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute actual and predicted totals and any ``extra_aggs`` across all years, per property and optionally week."""
    predicted_col = prediction_of(target)
    return scored.groupBy(*by, CODE_COLUMN, *(["week"] if per_week else [])).agg(
        F.count("*").alias("n_rows"),
        sum_or_zero(target).alias(target),
        F.sum(predicted_col).alias(predicted_col),
        rmse(F.col(predicted_col), F.col(target)).alias("rmse"),
        *extra_aggs,
    )


def compute_annual_ratios(scored: DataFrame, target: str) -> DataFrame:
    """Compute the predicted-to-actual ratio per property and year (-1 for a zero actual), with country statistics."""
    predicted_col = prediction_of(target)
    annual_ratios = materialize(
        scored.groupBy("country", CODE_COLUMN, "year")
        .agg(
            sum_or_zero(target).alias(target), F.sum(predicted_col).alias(predicted_col)
        )
        .withColumn(
            "ratio",
            ratio(F.col(predicted_col), F.col(target), ZeroActualPolicy.SENTINEL),
        )
    )
    country_stats = annual_ratios.groupBy("country").agg(
        F.count("*").alias("country_rows"),
        F.avg("ratio").alias("country_mean_ratio"),
        F.stddev_pop("ratio").alias("country_std_ratio"),
    )
    return join_group_stats(annual_ratios, country_stats, ["country"])


def compute_error_histograms(
    scored: DataFrame, target: str, by: Sequence[str], bins: int = ERROR_BINS
) -> DataFrame:
    """Compute histograms of prediction errors and ratios, using a ratio of -1 where the actual is zero."""
    errors = add_prediction_errors(
        scored, prediction_of(target), target, ZeroActualPolicy.SENTINEL
    )
    return compute_histogram(errors, ["error", "ratio"], bins, by)


def find_anomalies(
    scored: DataFrame, properties: DataFrame, min_ratio: float = 2.0
) -> DataFrame:
    """Return properties whose ratio of ``predicted`` to ``target`` exceeds ``min_ratio``, with their revenue totals."""
    anomalies = add_prediction_errors(scored, "predicted", "target").where(
        F.col("ratio") > min_ratio
    )
    return (
        anomalies.select("country", CODE_COLUMN, "ratio", "rel_error", "predicted")
        .join(
            properties.select(CODE_COLUMN, "total2019", "max_total"),
            CODE_COLUMN,
            "left",
        )
        .select(
            "country",
            CODE_COLUMN,
            "ratio",
            "rel_error",
            "total2019",
            "predicted",
            "max_total",
        )
    )


def select_top_features(
    importances: DataFrame, by: Sequence[str], top: int = 25
) -> DataFrame:
    """Keep the rows of each model's ``top`` features, adding their mean importance across folds and their rank.

    ``by`` identifies a model. Each model has one row per feature and fold, regardless of training set size.
    """
    mean_importance = F.avg("importance").over(Window.partitionBy(*by, "feature"))
    rank = F.dense_rank().over(
        Window.partitionBy(*by).orderBy(F.desc("mean_importance"), "feature")
    )
    return (
        importances.withColumn("mean_importance", mean_importance)
        .withColumn("importance_rank", rank)
        .where(F.col("importance_rank") <= top)
    )
