"""Tests for distributed quantiles, ranks, histograms and sketches against in-memory reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staycast.functions.numbers import uniform
from staycast.operators import evaluation, ordering, outliers, profile, quantiles
from staycast.plans import bookings, bookings_sql
from staycast.sources.figures import create_dataframe
from tests.compare import run_sql, to_sorted_tuples

PERCENTILES = (0, 1, 15, 50, 85, 99, 100)


@pytest.fixture(scope="module")
def values(spark):
    """Sample values in five groups: continuous, low-cardinality, skewed to one value, null-keyed and single-row."""
    row_id = F.col("id")
    random_value = uniform(1, "id")
    group = F.when(row_id == 0, "single").otherwise(
        F.get(F.lit(["spread", "few", "dominant"]), (row_id % 4).cast("int"))
    )
    value = (
        F.when(row_id % 101 == 1, None)
        .when(group == "few", F.floor(random_value * 4))
        .when((group == "dominant") & (random_value < 0.6), 0.0)
        .otherwise(F.tan((random_value - 0.5) * 3))
    )
    return spark.range(20_000, numPartitions=7).select(
        "id", group.alias("group"), value.alias("value")
    )


@pytest.mark.parametrize("accuracy", [20, 500, quantiles.SKETCH_ACCURACY])
def test_exact_quantiles_are_independent_of_sketch_accuracy(values, accuracy):
    actual = quantiles.exact_quantiles(
        values, "value", PERCENTILES, ["group"], accuracy
    ).collect()
    values_by_group = (
        values.toPandas().fillna({"group": "null"}).dropna().groupby("group")["value"]
    )
    assert len(actual) == 5 * len(PERCENTILES)
    for row in actual:
        group = values_by_group.get_group(row.group or "null")
        assert (row.n_values, row.quantile) == (
            len(group),
            pytest.approx(np.percentile(group, row.percent), abs=1e-12),
        )


def test_summary_stats_without_grouping_columns(values):
    non_null_values = values.toPandas()["value"].dropna()
    summary = profile.compute_summary_stats(values, "value", []).first()
    assert (
        summary.n_values,
        summary.mean,
        summary.median,
        summary.std,
    ) == pytest.approx(
        (
            len(non_null_values),
            non_null_values.mean(),
            non_null_values.median(),
            non_null_values.std(),
        )
    )


def test_row_numbers_match_global_sort(values):
    ranked_pdf = ordering.add_row_numbers(
        values.dropna(subset="value"), ["group"], [F.desc("value"), "id"]
    ).toPandas()
    groups = ranked_pdf.sort_values(["value", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )
    for _, group in groups:
        assert list(group["position"]) == list(range(1, len(group) + 1))
        assert set(group["group_size"]) == {len(group)}


def test_running_min_propagates_across_partitions(values):
    running_min_df = ordering.add_running_min(
        values.dropna(),
        "least",
        F.col("value"),
        ["group"],
        ["id"],
        F.floor(F.col("id") / 300),
    )
    actual_pdf = running_min_df.toPandas().sort_values("id")
    assert actual_pdf["least"].equals(actual_pdf.groupby("group")["value"].cummin())


def test_outlier_bounds_and_clipping_match_known_values(spark):
    train_df = create_dataframe(
        spark, [(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double"
    )
    bounds_df = outliers.compute_outlier_bounds(train_df, "x", [])
    assert tuple(bounds_df.first()) == pytest.approx((1.45, 7.3, -21.95, 30.7))
    test_df = create_dataframe(spark, [(-50.0,), (5.0,), (31.0,), (None,)], "x double")
    clipped_df = outliers.clip_outliers(test_df, bounds_df, "x", "x", [])
    assert [x for x, in to_sorted_tuples(clipped_df)] == pytest.approx(
        [None, -21.95, 5, 30.7]
    )
    assert to_sorted_tuples(
        outliers.build_outlier_report(test_df, bounds_df, "x", []).select(
            "n_values", "n_below", "n_above"
        )
    ) == [(3, 1, 1)]


def test_histogram_puts_max_in_last_bin_and_constant_in_first(spark):
    df = create_dataframe(
        spark, [(0, 7), (5, 7), (10, 7), (None, None)], "spread int, constant int"
    )
    histogram_df = profile.compute_histogram(df, ["spread", "constant"], 2, [])
    assert to_sorted_tuples(
        histogram_df.select("measure", "bin", "bin_low", "n_values")
    ) == [
        ("constant", 0, 7, 3),
        ("spread", 0, 0, 1),
        ("spread", 1, 5, 2),
    ]


def test_constant_column_has_null_correlation_despite_rounding_error(spark):
    df = spark.range(1000, numPartitions=7).select(
        "id", F.lit(0.1).alias("constant"), (-F.col("id")).alias("falling")
    )
    actual = {
        (a, b): value
        for a, b, _, value in profile.compute_correlation_matrix(
            df, df.columns, []
        ).collect()
    }
    assert len(actual) == 9
    assert actual["id", "constant"] is None and actual["constant", "constant"] is None
    assert actual["id", "falling"] == actual["falling", "id"] == pytest.approx(-1)


def test_key_counts(values):
    counts = profile.count_rows_and_keys(
        values, [], {"missing": F.col("value").isNull()}, key="group"
    ).first()
    assert counts.asDict() == {"n_rows": 20_000, "missing": 199, "n_keys": 4}


def test_regression_metrics_match_known_values(spark):
    df = create_dataframe(
        spark, [(110.0, 100.0), (5.0, 0.0), (0.0, 0.0)], "p double, y double"
    )
    assert tuple(
        evaluation.compute_regression_metrics(df, "p", "y", []).first()
    ) == pytest.approx((3, 2, 1, 6.455, 5, 0.1, 1.1), abs=1e-3)


def test_property_totals_aggregate_across_years(spark):
    scored_df = create_dataframe(
        spark,
        [
            ("A", 2018, 1, 10.0, 11.0),
            ("A", 2019, 1, 20.0, 19.0),
            ("A", 2019, 2, 5.0, 6.0),
        ],
        "accommodation_code string, year int, week int, revenue double, predicted_revenue double",
    )
    assert to_sorted_tuples(
        evaluation.compute_property_totals(scored_df, "revenue", [])
    ) == [("A", 3, 35, 36, 1)]
    assert to_sorted_tuples(
        evaluation.compute_property_totals(scored_df, "revenue", [], per_week=True)
    ) == [
        ("A", 1, 2, 30, 30, 1),
        ("A", 2, 1, 5, 6, 1),
    ]


def test_top_features_preserve_folds_and_break_ties_by_name(spark):
    importances = [
        ("b", 1, 0.5),
        ("b", 2, 0.25),
        ("a", 1, 0.25),
        ("a", 2, 0.5),
        ("c", 1, 0.25),
        ("c", 2, 0.25),
    ]
    top_features_df = evaluation.select_top_features(
        create_dataframe(
            spark, importances, "feature string, fold int, importance double"
        ),
        [],
        top=2,
    )
    assert to_sorted_tuples(
        top_features_df.select("feature", "fold", "importance_rank")
    ) == [
        ("a", 1, 1),
        ("a", 2, 1),
        ("b", 1, 2),
        ("b", 2, 2),
    ]


def assert_quantile_rank_close(
    sorted_values: np.ndarray, value: float, probability: float
) -> None:
    left_index = np.searchsorted(sorted_values, value - abs(value) * 1e-12)
    right_index = np.searchsorted(
        sorted_values, value + abs(value) * 1e-12, side="right"
    )
    assert left_index < right_index, "the quantile must be one of the values"
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        left_index + 1 - tolerance
        <= probability * len(sorted_values)
        <= right_index + tolerance
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_revenue_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    revenues = (
        run_sql(data_dir, bookings_sql.WEEKLY_PERFORMANCE)
        .to_pandas()
        .groupby(["country", "year"])["revenue"]
    )
    actual = bookings.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * revenues.ngroups
    for row in actual:
        sorted_values = np.sort(revenues.get_group((row.country, row.year)))
        assert row.n_weeks == len(sorted_values)
        assert_quantile_rank_close(sorted_values, row.revenue, row.percent / 100)
        if row.percent in (0, 100):
            assert row.revenue == pytest.approx(
                np.percentile(sorted_values, row.percent)
            )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_clip_bounds_report_exact_outlier_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nights = (
        run_sql(data_dir, bookings_sql.BOOKING_NIGHTS)
        .to_pandas()
        .dropna(subset="revenue")
        .groupby("country")
    )
    actual = bookings.approx_clip_bounds(spark, data_dir).collect()
    assert len(actual) == nights.ngroups
    for row in actual:
        sorted_values = np.sort(nights.get_group(row.country)["revenue"])
        assert_quantile_rank_close(sorted_values, row.q15, 0.15)
        assert_quantile_rank_close(sorted_values, row.q85, 0.85)
        assert row.upper_bound == pytest.approx(row.q85 + 4 * (row.q85 - row.q15))
        outlier_counts = (
            (sorted_values < row.lower_bound).sum(),
            (sorted_values > row.upper_bound).sum(),
        )
        assert (row.n_nights, row.n_below, row.n_above) == (
            len(sorted_values),
            *outlier_counts,
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_tolerance_at_every_grain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = run_sql(
        data_dir,
        f"""SELECT country, year, week, count(*) AS days_booked, count(DISTINCT accommodation_code) AS properties,
                   count(DISTINCT booking_id) AS n_bookings
            FROM ({bookings_sql.NIGHTS_IN_WEEKS}) GROUP BY country, ROLLUP (year, week)""",
    ).to_pandas()
    approx_pdf = bookings.approx_booked_properties(spark, data_dir).toPandas()
    merged = pd.merge(
        approx_pdf,
        exact_pdf,
        "outer",
        ["country", "year", "week"],
        suffixes=("", "_exact"),
    )
    assert merged["days_booked"].equals(merged["days_booked_exact"])
    for name in ("properties", "n_bookings"):
        assert (
            (merged[name] - merged[f"{name}_exact"]).abs()
            <= np.maximum(2, 0.05 * merged[f"{name}_exact"])
        ).all()
