"""Tests that histogram-based fits avoid redundant row processing, using synthetic weekly data."""

from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from staycast.functions.numbers import uniform
from staycast.models import histogram_boosting
from staycast.models.bins import Binning
from staycast.models.boosting import BoostParams, fit_regressor
from staycast.models.features import WEEKLY
from staycast.models.training_sets import BINNED_ROWS_CONFIG_KEY, training_sets
from staycast.plans.panel import TARGETS
from staycast.sources.scratch import materialize

N_ROWS = 600
PARAMS = BoostParams(trees=2, depth=2, rate=0.5, min_leaf_rows=2)


@pytest.fixture(scope="module")
def weeks(spark):
    """Return synthetic weekly data. The last row, in the test split, has a unique week. Week 0 has zero revenue."""
    line_id = F.col("line_id")
    features = {
        name: F.floor(uniform(seed, line_id) * 3).cast("int")
        for seed, name in enumerate(WEEKLY.names)
    }
    features["week"] = F.when(line_id == N_ROWS - 1, 9).otherwise(features["week"])
    df = (
        spark.range(0, N_ROWS, 1, 2)
        .toDF("line_id")
        .withColumns({**features, "country": F.lit("DE")})
    )
    targets = {
        "revenue": F.col("week") * (5 + F.col("elevation") + uniform(99, line_id)),
        "occupancy": uniform(98, line_id),
    }
    return materialize(
        df.withColumns(
            {**targets, "side": F.when(line_id < 450, "train").otherwise("test")}
        )
    )


@pytest.fixture(autouse=True)
def packed(spark, monkeypatch) -> Iterator[list[int]]:
    """Force binning for every training set and yield the row counts passed to ``Binning.batches``, one per call."""
    row_counts, original_batches = [], Binning.batches

    def batches_spy(binning, encoded_df, n_rows, targets):
        row_counts.append(n_rows)
        return original_batches(binning, encoded_df, n_rows, targets)

    monkeypatch.setattr(Binning, "batches", batches_spy)
    spark.conf.set(BINNED_ROWS_CONFIG_KEY, "1")
    yield row_counts
    spark.conf.unset(BINNED_ROWS_CONFIG_KEY)


def test_histograms_below_root_count_at_most_half_of_rows_per_level(weeks, monkeypatch):
    rows_per_level = []
    original_histograms = histogram_boosting.HistogramBooster._histograms

    def histograms_spy(*args):
        histograms = original_histograms(*args)
        rows_per_level.append(histograms[0].sum() / len(WEEKLY.names))
        return histograms

    monkeypatch.setattr(
        histogram_boosting.HistogramBooster, "_histograms", histograms_spy
    )
    with training_sets(weeks, WEEKLY, TARGETS, "line_id") as datasets:
        fit_regressor(datasets["DE"], "revenue", replace(PARAMS, trees=1, depth=3))
    root_count, *non_root_counts = rows_per_level
    assert (
        root_count == N_ROWS
        and len(non_root_counts) == 2
        and max(non_root_counts) <= N_ROWS / 2
    )
