"""Tests for blockwise training, resuming fits and per-tree accuracy, using synthetic data with a known signal."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast import cli
from staycast.functions.numbers import uniform
from staycast.models import blocks, boosting, fitting
from staycast.models.blocks import FitProgress
from staycast.models.boosting import (
    BoostParams,
    fit_classifier,
    fit_regressor,
    score,
    score_with_models,
)
from staycast.models.features import FeatureSet
from staycast.models.training_sets import training_sets
from staycast.operators import splits
from staycast.sources.scratch import materialize
from tests.compare import assert_same_rows, to_sorted_tuples

FEATURES = FeatureSet(("kind", "size"), categorical=("kind",))
PARAMS = BoostParams(
    trees=6, block_trees=2, depth=1, rate=0.6, min_leaf_rows=5, row_share=0.8
)


@pytest.fixture(scope="module")
def planted(spark):
    kind = F.floor(uniform(1, "id") * 8).cast("int")
    size = uniform(2, "id")
    y = 3 * (kind % 3) + 8 * size + uniform(3, "id")
    columns = {
        "country": F.lit("A"),
        "kind": kind,
        "size": size,
        "y": y,
        "high": (y > 8).cast("int"),
    }
    df = spark.range(900).withColumns(columns).coalesce(1)
    return materialize(
        splits.assign_random_folds(splits.assign_validation_split(df, "id"), "id", 3)
    )


@pytest.fixture(scope="module")
def training(planted):
    with training_sets(planted, FEATURES, ["y", "high"], "id") as datasets:
        yield datasets["A"]


class TreeFitSpy:
    """Record the tree indices requested from MLlib, and raise on the block that starts at ``stop_at``."""

    def __init__(self, estimator):
        self.grown = []
        self.stop_at = None
        self._estimator = estimator

    def __call__(self, learner, encoding, params, tree_indices: range):
        if tree_indices.start == self.stop_at:
            raise RuntimeError("stopped on purpose")
        self.grown += tree_indices
        return self._estimator(learner, encoding, params, tree_indices)


@pytest.fixture
def nursery(monkeypatch):
    monkeypatch.setattr(boosting, "_estimator", TreeFitSpy(boosting._estimator))
    return boosting._estimator


def predict_staged(df, model):
    """Return staged predictions and labels. Prediction column n comes from the model truncated to its first n trees."""
    unvalidated = replace(model, validation_losses=())
    tree_counts = range(1, model.ensemble.getNumTrees + 1)
    scored = score_with_models(
        df, {f"p{n_trees}": unvalidated.best_within(n_trees) for n_trees in tree_counts}
    ).toPandas()
    return (
        scored[[f"p{n_trees}" for n_trees in tree_counts]].to_numpy(),
        scored[[model.target]].to_numpy(),
    )


def log_losses(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean(axis=0)


def test_blocks_cover_every_tree_once():
    assert BoostParams(trees=25_000, patience=500).blocks(True) == [
        range(n, n + 500) for n in range(0, 25_000, 500)
    ]
    low_patience_params = BoostParams(trees=70, patience=2, block_trees=20)
    assert list(map(len, low_patience_params.blocks(True))) == [4, 4, 8, 16, 20, 18]
    assert list(map(len, low_patience_params.blocks(False))) == [20, 20, 20, 10]


@pytest.mark.parametrize(
    ("learner", "target"), [(fit_regressor, "y"), (fit_classifier, "high")]
)
def test_later_blocks_reduce_loss_and_report_full_ensemble_losses(
    planted, training, learner, target
):
    model = learner(
        training,
        target,
        replace(PARAMS, trees=8, block_trees=4, validation_loss="absolute"),
    )
    assert model.validation_losses[-1] < 0.9 * model.validation_losses[3]
    predicted, actual = predict_staged(planted.where("validation"), model)
    expected = (
        2 * log_losses(predicted, actual)
        if model.is_classifier
        else np.abs(predicted - actual).mean(axis=0)
    )
    assert model.validation_losses == pytest.approx(expected)


def test_single_tree_blocks_match_single_block_fit(planted, training):
    params = replace(PARAMS, trees=3, row_share=1.0)
    multi_block, single_block = (
        fit_regressor(training, "y", replace(params, block_trees=size))
        for size in (1, 3)
    )
    assert_same_rows(
        score(planted, multi_block, "p"), score(planted, single_block, "p")
    )


def test_interrupted_fit_resumes_from_last_block_and_matches_uninterrupted_fit(
    spark, planted, training, nursery, tmp_path, monkeypatch
):
    residual_dirs = []
    progress = FitProgress(spark, str(tmp_path))
    monkeypatch.setattr(
        blocks,
        "materialize",
        lambda *args: residual_dirs.append(args[1]) or materialize(*args),
    )
    uninterrupted = fit_regressor(training, "y", PARAMS)
    nursery.grown, nursery.stop_at = [], 4
    with pytest.raises(RuntimeError, match="on purpose"):
        fit_regressor(training, "y", PARAMS, progress)
    nursery.stop_at = None
    resumed = fit_regressor(training, "y", PARAMS, progress)
    assert nursery.grown == list(range(6))
    assert resumed.validation_losses == pytest.approx(uninterrupted.validation_losses)
    assert_same_rows(score(planted, resumed, "p"), score(planted, uninterrupted, "p"))

    fit_regressor(training, "y", replace(PARAMS, trees=7), progress)
    assert nursery.grown == list(
        range(7)
    ), "a larger budget adds only its further trees"
    assert residual_dirs and not any(
        Path(path.removeprefix("file:")).exists() for path in residual_dirs
    )

    nursery.stop_at = 0
    for fresh_fit_args in (
        (training.leave_out(1)[0], "y", PARAMS, progress),
        (training, "high", PARAMS, progress),
        (training, "y", replace(PARAMS, seed=1), progress),
        (training, "y", PARAMS, replace(progress, resume=False)),
    ):
        with pytest.raises(RuntimeError, match="on purpose"):
            fit_regressor(*fresh_fit_args)


def test_progress_report_tracks_interrupted_resumed_and_restarted_fit(
    spark, training, store, nursery, capsys
):
    progress = FitProgress.within(store)
    dataset = training.leave_out(2)[0]
    params = replace(PARAMS, trees=4)

    def get_fit_states() -> list[tuple]:
        count_cols = "grown_trees", "n_blocks", "regrown_trees"
        return to_sorted_tuples(
            progress.fits().select(
                "group",
                "left_out_fold",
                "state",
                *count_cols,
                F.col("seconds_left") > 0,
            )
        )

    assert get_fit_states() == []
    nursery.stop_at = 2
    with pytest.raises(RuntimeError, match="on purpose"):
        fit_regressor(dataset, "y", params, progress)
    assert get_fit_states() == [("A", 2, "unfinished", 2, 1, 0, True)]
    cli.main(["progress", "--store", store.root], spark)
    assert "unfinished" in capsys.readouterr().out

    nursery.stop_at = None
    model = fit_regressor(dataset, "y", params, progress)
    assert get_fit_states() == [("A", 2, "finished", 4, 2, 0, False)]
    expected_best = model.ensemble.getNumTrees, min(model.validation_losses)
    assert to_sorted_tuples(progress.fits().select("best_trees", "best_loss")) == [
        expected_best
    ]

    fit_regressor(dataset, "y", params, replace(progress, resume=False))
    assert get_fit_states() == [("A", 2, "finished", 4, 4, 4, False)]


def test_fit_without_improvement_reports_early_stopping(planted, store):
    progress = FitProgress.within(store)
    with training_sets(
        planted.withColumn("y", F.lit(1.0)), FEATURES, ["y"], "id"
    ) as datasets:
        fit_regressor(datasets["A"], "y", replace(PARAMS, patience=1), progress)
    status_df = progress.fits().select(
        "state", "planned_trees", "grown_trees", "best_trees", "seconds_left"
    )
    assert to_sorted_tuples(status_df) == [("out_of_patience", 6, 2, 1, 0)]


def test_repeated_tuning_fits_only_new_trials(spark, training, store, nursery):
    progress = FitProgress.within(store, min_blocks=1)
    dataset = training.without_validation()
    trials = [replace(PARAMS, trees=1, depth=depth) for depth in (1, 2)]
    curves = fitting.compute_cv_curves(spark, dataset, {"y": trials[0]}, 3, progress)
    assert_same_rows(
        fitting.compute_cv_curves(spark, dataset, {"y": trials[0]}, 3, progress), curves
    )
    assert len(nursery.grown) == 3
    errors = fitting.compute_cv_mae(dataset, "y", trials, progress)
    assert len(nursery.grown) == 6
    assert np.allclose(errors, fitting.compute_cv_mae(dataset, "y", trials))


def test_accuracy_curve_matches_staged_predictions(spark, planted, training):
    params = replace(PARAMS, trees=4, block_trees=4, depth=3)
    curve = (
        fitting.compute_cv_accuracy_curve(spark, training, "high", params, 3)
        .toPandas()
        .sort_values("iter")
    )
    train_acc, test_acc, losses = [], [], []
    for fold, model in fitting.fit_per_fold(
        training.without_validation(), "high", params, fit_classifier
    ).items():
        probabilities, labels = predict_staged(planted, model)
        is_correct = (probabilities > 0.5) == labels
        is_held_out = planted.toPandas()["fold"] == fold
        train_acc.append(is_correct[~is_held_out].mean(axis=0))
        test_acc.append(is_correct[is_held_out].mean(axis=0))
        losses.append(log_losses(probabilities[~is_held_out], labels[~is_held_out]))
    expected = (
        range(4),
        np.mean(train_acc, 0),
        np.mean(test_acc, 0),
        np.std(test_acc, 0, ddof=1),
        np.mean(losses, 0),
    )
    assert curve.to_numpy() == pytest.approx(np.column_stack(expected))
    assert fitting.compute_cv_accuracy_curve(
        spark, training, "high", params, 4
    ).isEmpty(), "one of four folds is empty"
