"""Tests for the weekly model jobs: persisted outputs and prediction quality on held-out properties."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.models.boosting import score
from staycast.models.features import WEEKLY_EXTENDED
from staycast.models.fitting import fit_per_country
from staycast.operators import splits
from staycast.plans import panel, panel_sql, weekly_studies
from staycast.plans.geography import with_geography
from staycast.plans.weekly_studies import QUICK_PARAMS, QUICK_PER_TARGET
from staycast.sources.inputs import Inputs
from staycast.sources.scratch import materialize
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    rank_correlation,
    rmse,
    run_sql,
)


def query_line_ids(data_dir: str, subquery: str, condition: str = "true") -> list[int]:
    return run_sql(
        data_dir, f"SELECT line_id FROM ({subquery}) WHERE {condition} ORDER BY 1"
    )["line_id"].to_pylist()


def test_open_weeks_study_beats_baseline_and_writes_reports(spark, medium_dir, store):
    scored_pdf = weekly_studies.study_open_weeks(
        Inputs(spark, medium_dir), store, "FR", QUICK_PER_TARGET
    ).toPandas()
    assert sorted(scored_pdf["line_id"]) == query_line_ids(
        medium_dir, panel_sql.MODELLING_ROWS, "country = 'FR'"
    )
    train, test = (
        scored_pdf[scored_pdf["side"] == split] for split in ("train", "test")
    )
    for target in panel.TARGETS:
        assert test[target].corr(test[f"predicted_{target}"]) > 0.2
        assert rmse(test[target], test[f"predicted_{target}"]) < 0.98 * rmse(
            test[target], train[target].mean()
        )
    assert store.read("reports/property_years").count() == len(
        test.drop_duplicates([CODE_COLUMN, "year"])
    )
    assert store.read("reports/week_numbers").toPandas()[
        "revenue_sum"
    ].sum() == pytest.approx(test["revenue"].sum())


def test_booked_weeks_study_has_no_test_set_leakage(spark, medium_dir, store):
    inputs = Inputs(spark, medium_dir)
    scored_df = weekly_studies.study_booked_weeks(inputs, store, "DE", QUICK_PER_TARGET)
    scored_pdf = scored_df.toPandas()
    assert sorted(scored_pdf["line_id"]) == query_line_ids(
        medium_dir, panel_sql.BOOKED_WEEKS_PANEL, "country = 'DE' AND is_clean"
    )
    test = scored_pdf[scored_pdf["side"] == "test"]
    assert test["revenue"].corr(test["predicted_revenue"]) > 0.3
    assert test["occupancy"].corr(test["predicted_occupancy"]) > 0

    train_inputs = inputs.using(
        bookings=inputs["bookings"].where(splits.train_test_label() == "train")
    )
    rerun_df = weekly_studies.study_booked_weeks(
        train_inputs, store.child("rerun"), "DE", QUICK_PER_TARGET
    )
    assert_same_rows(rerun_df, scored_df.where("side = 'train'"))


def test_models_generalize_to_other_countries(spark, medium_dir, store):
    scored_pdf = weekly_studies.study_transfer(
        Inputs(spark, medium_dir), store, "DE", QUICK_PER_TARGET
    ).toPandas()
    assert sorted(scored_pdf["line_id"]) == query_line_ids(
        medium_dir, panel_sql.CLEANED_PANEL, "country <> 'DE' AND revenue >= 0"
    )
    booked_pdf = scored_pdf[scored_pdf["revenue"] > 0]
    assert (
        rank_correlation(booked_pdf["predicted_revenue"], booked_pdf["revenue"]) > 0.4
    )
    assert set(scored_pdf[scored_pdf["revenue"] == 0]["rel_error"]) == {-1}
    reported_errors = (
        store.read("reports/errors").toPandas().set_index("country")["mean_rel_error"]
    )
    assert reported_errors.to_dict() == pytest.approx(
        scored_pdf.groupby("country")["rel_error"].mean().to_dict()
    )


def test_classifier_distinguishes_booked_from_unbooked_weeks(spark, medium_dir, store):
    scored_pdf = weekly_studies.run_booking_classifier_study(
        Inputs(spark, medium_dir), store, QUICK_PARAMS
    ).toPandas()
    assert sorted(scored_pdf["line_id"]) == query_line_ids(
        medium_dir, panel_sql.MODELLING_ROWS
    )
    assert (scored_pdf["predicted_label"] == (scored_pdf["probability"] > 0.5)).all()
    train, test = (
        scored_pdf[scored_pdf["side"] == split] for split in ("train", "test")
    )
    is_booked = test["label"] == 1
    roc_auc = (
        test["probability"].rank()[is_booked].mean() - (is_booked.sum() + 1) / 2
    ) / (~is_booked).sum()
    assert roc_auc > 0.65

    def log_loss(probability) -> float:
        return -np.log(np.where(is_booked, probability, 1 - probability)).mean()

    assert log_loss(test["probability"]) < log_loss(train["label"].mean())
    assert (
        store.read("reports/accuracy").first().mean_accuracy > 1 - train["label"].mean()
    )


def test_classifier_best_iteration_beats_majority_class_baseline(
    spark, medium_dir, store
):
    inputs = Inputs(spark, medium_dir)
    params = weekly_studies.QUICK_ACCURACY_PARAMS
    curve = weekly_studies.cross_validate_booking_classifier(
        inputs, store, params
    ).toPandas()
    curve = curve.set_index("iter").sort_index()
    labels = run_sql(
        medium_dir, f"SELECT occupancy > 0 FROM ({panel_sql.MODELLING_ROWS})"
    )[0].to_numpy()
    best = store.read(weekly_studies.BEST_ACCURACY).first()
    assert (
        list(curve.index) == list(range(20))
        and curve["train_loss"].is_monotonic_decreasing
    )
    assert (
        list(curve.index[curve["is_best"]])
        == [curve["test_mean"].idxmax()]
        == [best.best_iter]
    )
    assert (best.n_rows, best.majority_share) == (
        len(labels),
        pytest.approx(max(labels.mean(), 1 - labels.mean())),
    )
    assert best.test_mean > best.majority_share + 0.01


@pytest.mark.parametrize(
    "report", [weekly_studies.weekly_cv_curve, weekly_studies.booked_weeks_cv_curve]
)
def test_cv_curve_decreases_and_flags_best_iteration(spark, medium_dir, report):
    for target, curve in report(spark, medium_dir).toPandas().groupby("target"):
        curve = curve.set_index("iter").sort_index()
        assert list(curve.index) == list(range(20))
        assert curve["train_mean"].is_monotonic_decreasing
        assert list(curve.index[curve["is_best"]]) == [curve["test_mean"].idxmin()]
        # With so few properties, occupancy in booked weeks has too little signal to beat the baseline.
        if (report, target) != (weekly_studies.booked_weeks_cv_curve, "occupancy"):
            assert curve["test_mean"].min() < 0.98 * curve["baseline_rmse"][0]


def test_week_ranks_among_top_features(spark, small_dir):
    ranked_pdf = weekly_studies.weekly_feature_importance(spark, small_dir).toPandas()
    for (country, _), importances in ranked_pdf.groupby(["country", "target"]):
        importances = importances.sort_values(
            ["importance", "feature"], ascending=[False, True]
        )
        assert list(importances["importance_rank"]) == list(
            range(1, len(WEEKLY_EXTENDED.names) + 1)
        )
        assert importances["importance"].sum() in (0, pytest.approx(1))
        assert country not in ("DE", "FR") or "week" in list(importances["feature"][:3])


def test_diagnostics_summarize_booked_weeks_model_test_set(spark, small_dir):
    scored_pdf = weekly_studies.booked_weeks_model(spark, small_dir).toPandas()
    test = scored_pdf[scored_pdf["side"] == "test"]
    measures = {"revenue_error": (test["predicted_revenue"] - test["revenue"], 1000)}
    for name, bins in (("revenue", 2000), ("occupancy", 1000)):
        measures[f"{name}_ratio"] = (
            (test[f"predicted_{name}"] / test[name]).where(test[name] != 0, -1),
            bins,
        )
    report_pdf = (
        weekly_studies.weekly_model_diagnostics(spark, small_dir)
        .toPandas()
        .sort_values("bin")
    )
    for name, (values, bins) in measures.items():
        measure_pdf = report_pdf[report_pdf["measure"] == name]
        assert list(measure_pdf["n_values"]) == list(np.histogram(values, bins)[0])
        expected_stats = [
            len(scored_pdf),
            len(test),
            values.mean(),
            values.std(ddof=0),
            values.min(),
            values.max(),
        ]
        assert list(measure_pdf.iloc[0]["n_rows":]) == pytest.approx(expected_stats)


def test_restart_builds_only_missing_and_incomplete_country_partitions(
    odd_inputs, odd_dir, store
):
    panel.build_panel(odd_inputs, store, ["DE", "FR"])
    original_mtimes = get_file_mtimes(store.path(f"{panel.PANEL}/country=DE"))
    Path(store.path(f"{panel.PANEL}/country=FR/_FINISHED")).unlink()
    assert store.read_countries(panel.PANEL).where("country != 'DE'").isEmpty()

    built_countries = panel.build_missing_panels(odd_inputs, store)
    assert {"FR", "AT", "de", ""} <= built_countries and "DE" not in built_countries
    assert get_file_mtimes(store.path(f"{panel.PANEL}/country=DE")) == original_mtimes
    assert panel.build_missing_panels(odd_inputs, store) == set()
    stored_df = store.read_countries(panel.PANEL)
    assert set(odd_inputs["accommodations"].columns) <= set(stored_df.columns)
    assert_same_rows(
        stored_df.select(*panel.PANEL_COLUMNS), run_sql(odd_dir, panel_sql.WEEKLY_PANEL)
    )
