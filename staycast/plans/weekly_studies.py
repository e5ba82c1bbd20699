"""Weekly model studies: open weeks, booked weeks, cross-country transfer and feature importance."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.concurrency import run_jobs
from staycast.functions.codes import CODE_COLUMN
from staycast.functions.errors import ZeroActualPolicy, ratio, relative_error
from staycast.models import fitting
from staycast.models.blocks import FitProgress
from staycast.models.boosting import (
    BoostedModel,
    BoostParams,
    fit_classifier,
    score,
    score_by_key,
    score_with_models,
)
from staycast.models.features import WEEKLY, WEEKLY_EXTENDED
from staycast.models.training_sets import training_sets
from staycast.operators import evaluation, profile, quality, splits
from staycast.operators.evaluation import prediction_of
from staycast.operators.panel import ROW_KEY
from staycast.operators.rows import join_group_stats
from staycast.operators.training_logs import best_iteration
from staycast.plans import panel
from staycast.plans.baseline import CURVE_COLUMNS
from staycast.plans.geography import with_elevation, with_geography
from staycast.plans.panel import TARGETS
from staycast.sources.inputs import Inputs, init_job
from staycast.sources.scratch import materialize
from staycast.sources.store import Store

SCORED_WEEKS = "scored_weeks"
ACCURACY_CURVE = "accuracy_curve"
BEST_ACCURACY = "reports/best_accuracy"

ParamsPerTarget = Mapping[str, BoostParams]

# Production hyperparameters for the two studies and the classifier.
OPEN_WEEKS_PARAMS = {
    "revenue": BoostParams(trees=1500, depth=10, rate=0.01, seed=42),
    "occupancy": BoostParams(trees=1500, depth=10, seed=42),
}
BOOKED_WEEKS_PARAMS = dict.fromkeys(TARGETS, BoostParams(trees=2000, depth=10, seed=42))
CLASSIFIER_PARAMS = BoostParams(trees=1000, depth=6, seed=42)

# Small models that train fast enough for interactive use.
QUICK_PARAMS = BoostParams(trees=6, depth=4, rate=0.5, min_leaf_rows=40, seed=42)
QUICK_PER_TARGET = dict.fromkeys(TARGETS, QUICK_PARAMS)
QUICK_CURVE_PARAMS = dict.fromkeys(TARGETS, replace(QUICK_PARAMS, trees=20, depth=3))
QUICK_ACCURACY_PARAMS = replace(QUICK_PARAMS, trees=20)

_OUTCOME = ("availability", *TARGETS, *map(prediction_of, TARGETS))


def study_open_weeks(
    inputs: Inputs,
    store: Store,
    country: str,
    params: ParamsPerTarget = OPEN_WEEKS_PARAMS,
) -> DataFrame:
    """Model one country's open weeks, booked or not, and write intermediate tables and test set reports."""
    countries = [country]
    properties = panel.build_model_properties(inputs, with_geography, countries)
    panel_df = store.write_countries(
        panel.PANEL, panel.plan_weekly_panel(inputs, countries, properties), countries
    )
    _, clean_df = run_jobs(
        store.spark,
        lambda: panel.write_corrupt_rows(panel_df, store, countries),
        lambda: store.write_countries(
            panel.CLEANED_PANEL, quality.filter_clean_rows(panel_df), countries
        ),
    )
    scored_df = _fit_and_score(
        clean_df.where(quality.is_open_past_week()), store, country, params
    )
    test_df = scored_df.where(F.col("side") == "test")
    store.write_all(
        {
            "reports/property_years": evaluation.compute_annual_ratios(
                test_df, "revenue"
            ),
            "reports/week_numbers": evaluation.compute_seasonal_curve(
                test_df, CURVE_COLUMNS, ["country"]
            ),
            "reports/errors": evaluation.compute_metrics_per_target(
                scored_df, TARGETS, ["country", "side"]
            ),
        }
    )
    return scored_df


def study_booked_weeks(
    inputs: Inputs,
    store: Store,
    country: str,
    params: ParamsPerTarget = BOOKED_WEEKS_PARAMS,
) -> DataFrame:
    """Model only one country's booked weeks, and write intermediate tables and test set reports."""
    properties = panel.build_model_properties(inputs, with_geography, [country])
    _, clean_df = panel.write_booked_panel(inputs, store, [country], properties)
    scored_df = _fit_and_score(clean_df, store, country, params)
    test_df = scored_df.where(F.col("side") == "test")
    store.write_all(
        {
            "reports/week_numbers": evaluation.compute_seasonal_curve(
                test_df, CURVE_COLUMNS, ["country"]
            ),
            "reports/errors": evaluation.compute_metrics_per_target(
                scored_df, TARGETS, ["country", "side"]
            ),
        }
    )
    return scored_df


def study_transfer(
    inputs: Inputs,
    store: Store,
    country: str,
    params: ParamsPerTarget = BOOKED_WEEKS_PARAMS,
) -> DataFrame:
    """Train booked-weeks models on one country and score the cleaned panel of all other countries."""
    properties = panel.build_model_properties(inputs, with_geography)
    _, clean_df = panel.write_booked_panel(inputs, store, [country], properties)
    models = _fit_on_train_split(
        splits.assign_group_split(clean_df), store, country, params
    )
    transfer_df = quality.filter_clean_rows(
        panel.plan_weekly_panel(inputs, properties=properties)
    ).where((F.col("country") != country) & (F.col("revenue") >= 0))
    errors = [
        (F.col(prediction_of(target)) - F.col(target)).alias(f"{target}_error")
        for target in TARGETS
    ]
    rel_error = relative_error(
        F.col("predicted_revenue"), F.col("revenue"), ZeroActualPolicy.SENTINEL
    ).alias("rel_error")
    scored_df = store.write(
        SCORED_WEEKS,
        _score_targets(transfer_df, models).select(
            *ROW_KEY, *_OUTCOME, *errors, rel_error
        ),
    )
    store.write_all(
        {
            "reports/errors": evaluation.compute_regression_metrics(
                scored_df,
                "predicted_revenue",
                "revenue",
                ["country"],
                ZeroActualPolicy.SENTINEL,
            ),
            "reports/week_numbers": evaluation.compute_seasonal_curve(
                scored_df, CURVE_COLUMNS, ["country"]
            ),
        }
    )
    return scored_df


def run_booking_classifier_study(
    inputs: Inputs,
    store: Store,
    params: BoostParams = CLASSIFIER_PARAMS,
    n_folds: int = 3,
) -> DataFrame:
    """Classify all countries' open weeks as booked or not, and report the cross-validated accuracy."""
    weeks = _build_labelled_weeks(inputs)
    progress = FitProgress.within(store)
    train_df = splits.assign_validation_split(
        _assign_pooled_folds(weeks, n_folds), "line_id", share=0.25
    )
    model, fold_models = None, {}
    with training_sets(train_df, WEEKLY, ["label"], "line_id", by="pool") as datasets:
        if datasets:
            model, fold_models = run_jobs(
                store.spark,
                lambda: fit_classifier(datasets["all"], "label", params, progress),
                lambda: fitting.fit_per_fold(
                    datasets["all"], "label", params, fit_classifier, progress
                ),
            )
    predicted_label = (F.col("probability") > 0.5).cast("int")
    accuracy_df = (
        score_by_key(train_df, fold_models, F.col("fold"), "probability")
        .groupBy("fold")
        .agg(F.avg((predicted_label == F.col("label")).cast("int")).alias("accuracy"))
        .agg(
            F.avg("accuracy").alias("mean_accuracy"),
            F.stddev_samp("accuracy").alias("std_accuracy"),
        )
    )
    scored_df = score(weeks, model, "probability").select(
        *ROW_KEY,
        "side",
        "label",
        "probability",
        predicted_label.alias("predicted_label"),
    )
    store.write_all({SCORED_WEEKS: scored_df, "reports/accuracy": accuracy_df})
    return store.read(SCORED_WEEKS)


def cross_validate_booking_classifier(
    inputs: Inputs,
    store: Store,
    params: BoostParams = CLASSIFIER_PARAMS,
    n_folds: int = 3,
) -> DataFrame:
    """Write the classifier's cross-validated accuracy per boosting iteration, and a report of the best iteration.

    ``majority_share`` is the baseline accuracy of always predicting the majority class of all ``n_rows`` open weeks.
    """
    weeks = _build_labelled_weeks(inputs)
    progress = FitProgress.within(store)
    with training_sets(
        _assign_pooled_folds(weeks, n_folds), WEEKLY, ["label"], "line_id", by="pool"
    ) as datasets:
        curve_df = fitting.compute_cv_accuracy_curve(
            store.spark, datasets.get("all"), "label", params, n_folds, progress
        )
    is_best = F.row_number().over(Window.orderBy(F.desc("test_mean"), "iter")) == 1
    majority_share = F.greatest(F.avg("label"), 1 - F.avg("label")).alias(
        "majority_share"
    )
    stats_df = weeks.agg(F.count("*").alias("n_rows"), majority_share)
    result_df = store.write(
        ACCURACY_CURVE,
        join_group_stats(curve_df.withColumn("is_best", is_best), stats_df, []),
    )
    store.write(
        BEST_ACCURACY,
        best_iteration(result_df.drop("is_best"), "test_mean", [], minimize=False),
    )
    return result_df


def cross_validate_open_weeks(
    inputs: Inputs,
    country: str,
    params: ParamsPerTarget = OPEN_WEEKS_PARAMS,
    progress: FitProgress | None = None,
) -> DataFrame:
    """Return three-fold CV loss curves for the open-weeks training set, with a constant-prediction baseline."""
    properties = panel.build_model_properties(inputs, with_geography, [country])
    return _cross_validate(
        panel.modelling_rows(inputs, [country], properties), country, params, progress
    )


def cross_validate_booked_weeks(
    inputs: Inputs,
    country: str,
    params: ParamsPerTarget = BOOKED_WEEKS_PARAMS,
    progress: FitProgress | None = None,
) -> DataFrame:
    """The same curves for the booked-weeks study."""
    booked_df = panel.booked_panel(
        inputs,
        [country],
        panel.build_model_properties(inputs, with_geography, [country]),
    )
    return _cross_validate(
        quality.filter_clean_rows(booked_df, quality.BOOKED_WEEK_RULES),
        country,
        params,
        progress,
    )


def build_all_open_weeks(inputs: Inputs, properties: DataFrame) -> DataFrame:
    """Materialize all modelling rows by country, with coast and price features and no train/test split."""
    weeks = _select_model_columns(panel.modelling_rows(inputs, properties=properties))
    return Store.scratch(inputs.spark).write_countries("weeks", weeks)


def open_weeks_model(
    spark: SparkSession,
    data_dir: str,
    country: str = "FR",
    params: ParamsPerTarget = QUICK_PER_TARGET,
) -> DataFrame:
    """Predict revenue and occupancy for one country's open weeks, including coast and price as features."""
    return study_open_weeks(
        init_job(spark, data_dir), Store.scratch(spark), country, params
    ).drop("availability")


def booked_weeks_model(
    spark: SparkSession,
    data_dir: str,
    country: str = "DE",
    params: ParamsPerTarget = QUICK_PER_TARGET,
) -> DataFrame:
    """Predict weekly revenue and occupancy for one country, conditional on the week being booked."""
    return study_booked_weeks(
        init_job(spark, data_dir), Store.scratch(spark), country, params
    ).drop("availability")


def cross_country_transfer(
    spark: SparkSession,
    data_dir: str,
    country: str = "DE",
    params: ParamsPerTarget = QUICK_PER_TARGET,
) -> DataFrame:
    """Evaluate how well one country's weekly models generalize to the other countries."""
    return study_transfer(
        init_job(spark, data_dir), Store.scratch(spark), country, params
    ).drop("availability")


def booked_week_classifier(
    spark: SparkSession, data_dir: str, params: BoostParams = QUICK_PARAMS
) -> DataFrame:
    """Predict each open week's probability of getting at least one booking."""
    return run_booking_classifier_study(
        init_job(spark, data_dir), Store.scratch(spark), params
    )


def booked_week_accuracy_curve(
    spark: SparkSession, data_dir: str, params: BoostParams = QUICK_ACCURACY_PARAMS
) -> DataFrame:
    """Return the booked-week classifier's three-fold CV accuracy per iteration, flagging the best iteration."""
    return cross_validate_booking_classifier(
        init_job(spark, data_dir), Store.scratch(spark), params
    )


def weekly_cv_curve(
    spark: SparkSession,
    data_dir: str,
    country: str = "FR",
    params: ParamsPerTarget = QUICK_CURVE_PARAMS,
) -> DataFrame:
    """Return three-fold CV RMSE per iteration for one country's weekly models, flagging the best iteration."""
    return cross_validate_open_weeks(init_job(spark, data_dir), country, params)


def booked_weeks_cv_curve(
    spark: SparkSession,
    data_dir: str,
    country: str = "DE",
    params: ParamsPerTarget = QUICK_CURVE_PARAMS,
) -> DataFrame:
    """Three-fold RMSE of one country's booked-weeks models after each tree, marking the best number of trees."""
    return cross_validate_booked_weeks(init_job(spark, data_dir), country, params)


def weekly_model_diagnostics(
    spark: SparkSession,
    data_dir: str,
    country: str = "DE",
    params: ParamsPerTarget = QUICK_PER_TARGET,
) -> DataFrame:
    """Distributions of the booked-weeks models' errors and ratios on the properties that they never saw."""
    scored_df = booked_weeks_model(spark, data_dir, country, params)
    is_scored_test_row = (F.col("side") == "test") & F.col(
        "predicted_revenue"
    ).isNotNull()
    counts_df = scored_df.agg(
        F.count("*").alias("n_rows"), F.count_if(is_scored_test_row).alias("test_rows")
    )
    metrics_df = scored_df.where(is_scored_test_row).select(
        (F.col("predicted_revenue") - F.col("revenue")).alias("revenue_error"),
        *[
            ratio(
                F.col(prediction_of(target)), F.col(target), ZeroActualPolicy.SENTINEL
            ).alias(f"{target}_ratio")
            for target in TARGETS
        ],
    )
    bins_df = profile.compute_distributions(
        metrics_df,
        {"revenue_error": 1000, "revenue_ratio": 2000, "occupancy_ratio": 1000},
    )
    return join_group_stats(bins_df, counts_df, []).select(
        "measure",
        "bin",
        "n_values",
        *counts_df.columns,
        "mean_value",
        "std_value",
        "range_low",
        "range_high",
    )


def weekly_feature_importance(
    spark: SparkSession, data_dir: str, params: ParamsPerTarget = QUICK_PER_TARGET
) -> DataFrame:
    """Rank features by importance in each country's weekly revenue and occupancy models."""
    inputs = init_job(spark, data_dir)
    weeks = build_all_open_weeks(
        inputs, panel.build_model_properties(inputs, with_geography)
    )
    models = fitting.fit_per_country(weeks, WEEKLY_EXTENDED, params, "line_id")
    trained_models = [
        entry for by_country in models.values() for entry in by_country.items()
    ]
    importances_df = fitting.build_importance_table(
        spark, trained_models, "country string"
    )
    return evaluation.select_top_features(importances_df, ["country", "target"]).drop(
        "mean_importance"
    )


def _select_model_columns(weeks: DataFrame) -> DataFrame:
    return weeks.select(
        "country", CODE_COLUMN, "line_id", *WEEKLY_EXTENDED.names, *TARGETS
    )


def _build_labelled_weeks(inputs: Inputs) -> DataFrame:
    weeks = splits.assign_group_split(
        panel.modelling_rows(
            inputs, properties=panel.build_model_properties(inputs, with_elevation)
        )
    )
    label = (F.col("occupancy") > 0).cast("int").alias("label")
    return materialize(
        weeks.select(*dict.fromkeys((*ROW_KEY, *WEEKLY.names)), "side", label)
    )


def _assign_pooled_folds(weeks: DataFrame, n_folds: int) -> DataFrame:
    """Put all countries' training rows into a single ``pool`` and assign them to random folds."""
    return splits.assign_random_folds(
        weeks.where(F.col("side") == "train").withColumn("pool", F.lit("all")),
        "line_id",
        n_folds,
    )


def _cross_validate(
    weeks: DataFrame,
    country: str,
    params: ParamsPerTarget,
    progress: FitProgress | None,
    n_folds: int = 3,
) -> DataFrame:
    train_df = _select_model_columns(weeks.where(splits.train_test_label() == "train"))
    folds_df = materialize(splits.assign_random_folds(train_df, "line_id", n_folds))
    with training_sets(folds_df, WEEKLY_EXTENDED, list(params), "line_id") as datasets:
        curves_df = fitting.compute_cv_curves(
            weeks.sparkSession, datasets.get(country), params, n_folds, progress
        )
    stddev_df = folds_df.agg(*[F.stddev_pop(target).alias(target) for target in params])
    baselines_df = stddev_df.unpivot([], list(params), "target", "baseline_rmse")
    rank_window = Window.partitionBy("target").orderBy("test_mean", "iter")
    return curves_df.join(baselines_df, "target").withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def _fit_and_score(
    weeks: DataFrame, store: Store, country: str, params: ParamsPerTarget
) -> DataFrame:
    split_df = splits.assign_group_split(weeks)
    _, models = run_jobs(
        store.spark,
        lambda: splits.require_no_leakage(split_df),
        lambda: _fit_on_train_split(split_df, store, country, params),
    )
    trained_models = [(country, model) for model in models.values() if model]
    store.write_all(
        {
            SCORED_WEEKS: _score_targets(split_df, models).select(
                *ROW_KEY, "side", *_OUTCOME
            ),
            "reports/importances": fitting.build_importance_table(
                store.spark, trained_models, "country string"
            ),
        }
    )
    return store.read(SCORED_WEEKS)


def _fit_on_train_split(
    split_df: DataFrame, store: Store, country: str, params: ParamsPerTarget
) -> dict[str, BoostedModel | None]:
    train_df = splits.assign_validation_split(
        split_df.where(F.col("side") == "train"), "line_id"
    )
    models = fitting.fit_per_country(
        train_df, WEEKLY_EXTENDED, params, "line_id", FitProgress.within(store)
    )
    return {target: by_country.get(country) for target, by_country in models.items()}


def _score_targets(
    rows: DataFrame, models: Mapping[str, BoostedModel | None]
) -> DataFrame:
    return score_with_models(
        rows, {prediction_of(target): model for target, model in models.items()}
    )
