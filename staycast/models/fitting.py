"""Concurrent model training across countries, cross-validation folds and hyperparameter sets."""

import itertools
import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.concurrency import map_jobs
from staycast.models.blocks import FitProgress
from staycast.models.boosting import (
    BoostedModel,
    BoostParams,
    fit_classifier,
    fit_regressor,
    score_by_key,
)
from staycast.models.curves import compute_binned_curves, compute_classifier_curve
from staycast.models.features import FeatureSet
from staycast.models.training_sets import TrainingSet, training_sets
from staycast.sources.figures import create_dataframe

Learner = Callable[[TrainingSet, str, BoostParams, FitProgress | None], BoostedModel]


def fit_per_country(
    df: DataFrame,
    features: FeatureSet,
    params: Mapping[str, BoostParams],
    row_key: str,
    progress: FitProgress | None = None,
) -> dict[str, dict[str, BoostedModel]]:
    """Fit one regressor for each target in ``params`` and each country present in the data."""
    with training_sets(df, features, list(params), row_key) as datasets:

        def fit_country(task: tuple[str, str]) -> BoostedModel:
            country, target = task
            return fit_regressor(datasets[country], target, params[target], progress)

        tasks = list(itertools.product(datasets, params))
        models = dict(zip(tasks, map_jobs(df.sparkSession, fit_country, tasks)))
        return {
            target: {country: models[country, target] for country in datasets}
            for target in params
        }


def fit_per_fold(
    training: TrainingSet,
    target: str,
    params: BoostParams,
    learner: Learner = fit_regressor,
    progress: FitProgress | None = None,
) -> dict[int, BoostedModel]:
    """For each non-empty fold, fit a model on the other folds. Return no models if all rows are in one fold."""

    def fit_fold(fold: int) -> BoostedModel:
        return learner(training.leave_out(fold)[0], target, params, progress)

    folds = training.folds if len(training.folds) > 1 else []
    return dict(zip(folds, map_jobs(training.rows.sparkSession, fit_fold, folds)))


def score_out_of_fold(
    df: DataFrame, models: Mapping[int, BoostedModel], output_col: str
) -> DataFrame:
    """Add out-of-fold predictions, averaging all models where ``fold`` is null. Input rows must be distinct."""
    fold = F.col("fold")
    if not models:
        return score_by_key(df, models, fold, output_col)
    exploded_df = df.where(fold.isNull()).withColumn(
        "_model", F.explode(F.lit(list(models)))
    )
    scored_df = score_by_key(exploded_df, models, F.col("_model"), output_col)
    averaged_df = scored_df.groupBy(*df.columns).agg(
        F.avg(output_col).alias(output_col)
    )
    return score_by_key(
        df.where(fold.isNotNull()), models, fold, output_col
    ).unionByName(averaged_df)


def compute_cv_curves(
    spark: SparkSession,
    training: TrainingSet | None,
    params: Mapping[str, BoostParams],
    n_folds: int,
    progress: FitProgress | None = None,
) -> DataFrame:
    """Compute the mean and sample standard deviation of RMSE across folds after ``iter + 1`` trees, per target.

    ``train_`` metrics use the training folds and ``test_`` metrics use the held-out fold. The result is empty
    unless all ``n_folds`` folds contain data.
    """

    def compute_fold_curve(task: tuple[str, int]) -> list[tuple]:
        target, fold = task
        train_set, test_set = training.without_validation().leave_out(fold)
        model = fit_regressor(train_set, target, params[target], progress)
        if training.is_binned:
            curves = compute_binned_curves(
                train_set,
                test_set,
                target,
                model.ensemble,
                model.params.bins,
                model.params.seed,
            )
            losses = enumerate(zip(*[mse for mse, _ in curves]))
        else:
            losses = enumerate(zip(model.losses(train_set), model.losses(test_set)))
        return [
            (target, iteration, math.sqrt(train), math.sqrt(test))
            for iteration, (train, test) in losses
        ]

    folds = training.folds if training and len(training.folds) == n_folds else []
    points = itertools.chain.from_iterable(
        map_jobs(spark, compute_fold_curve, itertools.product(params, folds))
    )
    agg_exprs = [
        agg_fn(split).alias(f"{split}_{name}")
        for split in ("train", "test")
        for name, agg_fn in (("mean", F.avg), ("std", F.stddev_samp))
    ]
    losses_df = create_dataframe(
        spark, points, "target string, iter int, train double, test double"
    )
    return losses_df.groupBy("target", "iter").agg(*agg_exprs)


def compute_cv_accuracy_curve(
    spark: SparkSession,
    training: TrainingSet | None,
    label: str,
    params: BoostParams,
    n_folds: int,
    progress: FitProgress | None = None,
) -> DataFrame:
    """Compute a classifier's cross-validated accuracy after ``iter + 1`` trees, using a decision threshold of 0.5.

    ``train_mean`` and ``train_loss`` (log loss) are means on the training folds. ``test_mean`` and ``test_std`` (sample
    standard deviation) use the held-out folds. The result is empty unless all ``n_folds`` folds contain data.
    """

    def compute_fold_curve(fold: int) -> list[tuple]:
        splits = training.without_validation().leave_out(fold)
        model = fit_classifier(splits[0], label, params, progress)
        if training.is_binned:
            (losses, train), (_, test) = compute_binned_curves(
                *splits, label, model.ensemble, params.bins, params.seed
            )
            return list(zip(itertools.count(), train, test, losses))
        curves = (
            compute_classifier_curve(
                split.labelled(label, model.encoding), model.ensemble
            ).collect()
            for split in splits
        )
        metric_pairs = zip(*map(sorted, curves))
        return [
            (train.iter, train.accuracy, test.accuracy, train.log_loss)
            for train, test in metric_pairs
        ]

    folds = training.folds if training and len(training.folds) == n_folds else []
    points = itertools.chain.from_iterable(map_jobs(spark, compute_fold_curve, folds))
    return (
        create_dataframe(
            spark, points, "iter int, train double, test double, loss double"
        )
        .groupBy("iter")
        .agg(
            F.avg("train").alias("train_mean"),
            F.avg("test").alias("test_mean"),
            F.stddev_samp("test").alias("test_std"),
            F.avg("loss").alias("train_loss"),
        )
    )


def build_importance_table(
    spark: SparkSession, models: Iterable[tuple[object, BoostedModel]], key_ddl: str
) -> DataFrame:
    """Return one importance row per model and feature. ``key_ddl`` defines the model key column, e.g. ``fold int``."""
    records = [
        (group, model.target, feature, importance)
        for group, model in models
        for feature, importance in model.importances().items()
    ]
    return create_dataframe(
        spark, records, f"{key_ddl}, target string, feature string, importance double"
    )


def build_parameter_grid(
    base_params: BoostParams, **choices: Sequence
) -> list[BoostParams]:
    """Return every combination of ``choices``, whose keywords must be ``BoostParams`` field names."""
    return [
        replace(base_params, **dict(zip(choices, values)))
        for values in itertools.product(*choices.values())
    ]


def sample_parameters(
    grid: Sequence[BoostParams], n_samples: int, seed: int
) -> list[BoostParams]:
    """Sample parameter sets without replacement. The result is deterministic for a given seed."""
    return random.Random(seed).sample(list(grid), n_samples)


def compute_cv_mae(
    training: TrainingSet,
    target: str,
    trials: Sequence[BoostParams],
    progress: FitProgress | None = None,
) -> list[list[float]]:
    """For each trial, compute the mean absolute error on each held-out fold."""

    def compute_fold_mae(task: tuple[BoostParams, int]) -> float:
        params, fold = task
        train_set, test_set = training.leave_out(fold)
        return fit_regressor(train_set, target, params, progress).losses(
            test_set, "absolute"
        )[-1]

    errors = iter(
        map_jobs(
            training.rows.sparkSession,
            compute_fold_mae,
            itertools.product(trials, training.folds),
        )
    )
    return [[next(errors) for _ in training.folds] for _ in trials]
