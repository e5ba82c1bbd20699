"""Tests for histogram-based fits of large training sets, using synthetic data with a known signal."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from staycast.functions.numbers import uniform
from staycast.models import boosting, fitting, histogram_boosting
from staycast.models.boosting import BoostParams, fit_classifier, fit_regressor, score
from staycast.models.features import FeatureSet
from staycast.models.registry import ModelRegistry
from staycast.models.training_sets import BINNED_ROWS_CONFIG_KEY, training_sets
from staycast.operators import splits
from staycast.sources.scratch import materialize
from tests.compare import assert_same_rows

FEATURES = FeatureSet(
    ("kind", "size", "noise", "constant"), categorical=("kind", "constant")
)
TARGETS = ["y", "high"]
PARAMS = BoostParams(trees=3, depth=2, rate=0.6, min_leaf_rows=5)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data in which one ``kind`` occurs only once, so it is unseen when its fold is held out."""
    kind = (
        F.when(F.col("id") == 0, 99)
        .otherwise(F.floor(uniform(1, "id") * 12))
        .cast("int")
    )
    size = uniform(2, "id")
    noise = F.when(F.col("id") % 7 > 0, uniform(4, "id"))
    y = 3 * (kind % 3) + 8 * size + 4 * uniform(3, "id")
    features = {"kind": kind, "size": size, "noise": noise, "constant": F.lit(1)}
    df = spark.range(3001, numPartitions=2).withColumns(
        {**features, "y": y, "high": (y > 9).cast("int")}
    )
    df = splits.assign_validation_split(df.withColumn("country", F.lit("A")), "id")
    return materialize(splits.assign_random_folds(df, "id", 3))


@pytest.fixture(scope="module")
def plain(planted):
    with training_sets(planted, FEATURES, TARGETS, "id") as datasets:
        yield datasets["A"]


@pytest.fixture
def binned(spark, planted, plain):
    """Yield the same data as ``plain``, with the row threshold lowered so that every new training set is binned."""
    spark.conf.set(BINNED_ROWS_CONFIG_KEY, "1")
    with training_sets(planted, FEATURES, TARGETS, "id") as datasets:
        yield datasets["A"]
    spark.conf.unset(BINNED_ROWS_CONFIG_KEY)


def test_binned_accuracy_curve_matches_mllib(spark, plain, binned, monkeypatch):
    expected = fitting.compute_cv_accuracy_curve(spark, plain, "high", PARAMS, 3)
    monkeypatch.delattr(boosting, "_estimator")
    assert_same_rows(
        fitting.compute_cv_accuracy_curve(spark, binned, "high", PARAMS, 3), expected
    )


@pytest.mark.parametrize(
    "changes",
    [{"block_trees": 2}, {"trees": 2, "depth": 8, "min_leaf_rows": 12}, {"depth": 0}],
)
def test_binned_regressor_matches_mllib_after_save_and_load(
    spark, planted, plain, binned, tmp_path, changes
):
    params = replace(PARAMS, **changes)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save("A", fit_regressor(binned, "y", params))
    train_df = planted.where("NOT validation")
    expected = fit_regressor(plain, "y", params)
    assert_same_rows(
        score(train_df, registry.load("A", "y", params), "p"),
        score(train_df, expected, "p"),
    )


def test_persisted_margins_and_extra_passes_do_not_change_predictions(
    planted, plain, binned, monkeypatch
):
    limits = {
        "_MAX_PENDING_NODES": 0,
        "_RENEWALS_PER_COPY": 2,
        "_MAX_PASS_BINS": 1,
        "_MAX_UNMERGED_BINS": 0,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(histogram_boosting, name, limit)
    actual, expected = (
        fit_classifier(dataset, "high", replace(PARAMS, trees=5))
        for dataset in (binned, plain)
    )
    assert_same_rows(score(planted, actual, "p"), score(planted, expected, "p"))


def test_binned_subsampling_is_independent_of_row_order(planted, binned):
    params = replace(PARAMS, row_share=0.5, feature_share=0.75)
    with training_sets(
        planted.repartition(3).sortWithinPartitions("noise"), FEATURES, ["y"], "id"
    ) as datasets:
        reordered = fit_regressor(datasets["A"], "y", params)
    assert_same_rows(
        score(planted, reordered, "p"),
        score(planted, fit_regressor(binned, "y", params), "p"),
    )
    assert (
        reordered.validation_losses
        != fit_regressor(binned, "y", replace(params, row_share=1)).validation_losses
    )


def test_binned_cache_is_shared_across_targets_and_rates_and_unpersisted_on_exit(
    planted, binned
):
    with training_sets(planted, FEATURES, TARGETS, "id") as datasets:
        for target, rate in zip(TARGETS, (0.1, 0.2)):
            fit_regressor(datasets["A"], target, replace(PARAMS, trees=1, rate=rate))
        (cached,) = datasets["A"].binned_copies.values()
        assert cached.batches.is_cached and not datasets["A"].rows.is_cached
        assert (
            cached.batches.map(lambda batch: len(batch.seeds)).sum()
            == planted.where("NOT validation").count()
        )
    assert not cached.batches.is_cached


def test_binned_classifier_validation_losses_match_mllib(plain, binned):
    actual, expected = (
        fit_classifier(dataset, "high", PARAMS) for dataset in (binned, plain)
    )
    assert actual.is_classifier and actual.validation_losses == pytest.approx(
        expected.validation_losses
    )


def test_binned_feature_importances_match_mllib(plain, binned):
    actual, expected = (
        fit_regressor(dataset, "y", PARAMS) for dataset in (binned, plain)
    )
    assert actual.importances() == pytest.approx(expected.importances())


def test_binned_loss_curves_match_mllib(spark, plain, binned):
    assert_same_rows(
        *[
            fitting.compute_cv_curves(
                spark, dataset, {"y": replace(PARAMS, trees=2)}, 3
            )
            for dataset in (binned, plain)
        ]
    )
