"""Task retries and recomputation, such as after an executor loss, do not change results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.numbers import uniform
from staycast.models.boosting import BoostParams, fit_regressor, score
from staycast.models.features import FeatureSet
from staycast.models.training_sets import TrainingSet, training_sets
from staycast.operators import splits
from staycast.plans import bookings_sql, panel, panel_sql
from tests.compare import assert_same_rows, run_sql


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_write_duplicates(odd_inputs, odd_dir, store):
    flaky_inputs = odd_inputs.using(
        **{
            name: fail_first_task_attempt(odd_inputs[name])
            for name in ("bookings", "weekly_availability")
        }
    )
    panel_df = panel.build_panel(flaky_inputs, store)
    assert_same_rows(
        panel_df.select(*panel.PANEL_COLUMNS), run_sql(odd_dir, panel_sql.WEEKLY_PANEL)
    )
    assert_same_rows(
        store.read_countries(panel.NIGHTS),
        run_sql(odd_dir, bookings_sql.BOOKING_NIGHTS),
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Synchronously drop all cached RDD blocks and shuffle outputs, as if the only executor were lost."""
    jsc = spark.sparkContext._jsc
    for rdd_info in jsc.sc().getRDDStorageInfo():
        jsc.env().blockManager().removeRdd(rdd_info.id())
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())


def test_fit_is_deterministic_under_repeated_cache_loss(spark, monkeypatch):
    n_rows = 2000
    x = uniform(1, "id")
    rows_computed = spark.sparkContext.accumulator(0)
    df = spark.range(n_rows).withColumns(
        {"country": F.lit("A"), "x": x, "y": x + uniform(2, "id")}
    )
    df = splits.assign_validation_split(df, "id")
    params = BoostParams(trees=6, depth=2, rate=0.5, row_share=0.5)

    def count_and_permute_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    def labelled_after_executor_loss(*args) -> DataFrame:
        simulate_executor_loss(spark)
        return original_labelled(*args)

    original_labelled = TrainingSet.labelled
    with training_sets(
        df.mapInArrow(count_and_permute_rows, df.schema),
        FeatureSet(("x",)),
        ["y"],
        "id",
    ) as sets:
        baseline_model = fit_regressor(sets["A"], "y", params)
        baseline_count = rows_computed.value
        monkeypatch.setattr(TrainingSet, "labelled", labelled_after_executor_loss)
        recovered_model = fit_regressor(sets["A"], "y", params)
    assert (
        rows_computed.value - baseline_count == 2 * n_rows
    ), "all rows were recomputed for the fit and again for its validation"
    assert recovered_model.validation_losses == pytest.approx(
        baseline_model.validation_losses
    )
    assert_same_rows(score(df, recovered_model, "p"), score(df, baseline_model, "p"))
