"""Tests that jobs avoid unnecessary sorts, spills and disk usage."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.plans import current_weeks, panel
from staycast.session import WRITE_TUNING_CONF
from staycast.sources.store import Store
from staycast.streaming import bookings
from staycast.streaming.feeds import Feed, await_all


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of the queries run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_id = get_last_execution_id() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_id, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def test_write_partitioned_by_country_avoids_sort(spark, odd_inputs, store):
    with executed_plans(spark) as plans:
        panel.write_nights(odd_inputs, store)
    assert plans and not any("Sort" in plan for plan in plans)


def test_write_nights_bounds_rows_per_task_with_skewed_countries(
    spark, odd_inputs, store
):
    # Synthetic one-night bookings in 40 countries, skewed so that the last country has more than half of the rows.
    n_rows = 300_000
    skewed_df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"concat('C', least(id % 100, 39), '-1') AS {CODE_COLUMN}",
        "id AS booking_id",
        "'2019-05-01' AS arrival_date",
        "'2019-05-02' AS departure_date",
        "'2019-01-01' AS booking_date",
        "1D AS gbv",
        "'BOOKING' AS booking_status",
    )
    nights_df = panel.write_nights(odd_inputs.using(bookings=skewed_df), store)
    rows_per_task = Counter()
    for file in Path(store.path(panel.NIGHTS)).rglob("*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert (
        rows_per_task.total() == n_rows and max(rows_per_task.values()) < 0.6 * n_rows
    )
    assert tuple(
        nights_df.agg(
            F.count_distinct("booking_id"), F.count_distinct("country")
        ).first()
    ) == (n_rows, 40)


def test_panel_files_are_sorted_by_accommodation_code(spark, odd_inputs, store):
    availability_df = spark.range(500).selectExpr(
        "id AS line_id",
        f"concat('FR-', id % 7) AS {CODE_COLUMN}",
        "2019 AS year",
        "int(id % 50) AS week",
        "1D AS availability",
    )
    panel.build_panel(odd_inputs.using(weekly_availability=availability_df), store)
    files = Path(store.path(panel.PANEL)).rglob("*.parquet")
    codes_per_file = [
        pq.ParquetFile(file).read([CODE_COLUMN])[CODE_COLUMN].to_pylist()
        for file in files
    ]
    assert codes_per_file and all(codes == sorted(codes) for codes in codes_per_file)


def test_stream_applies_write_tuning_conf_to_untuned_session(
    spark, odd_inputs, tmp_path
):
    session = spark.newSession()
    source = Feed(str(tmp_path / "feed"))
    odd_inputs["bookings"].write.parquet(source.folder)
    await_all(
        *bookings.start_nights_streams(source, Store(session, str(tmp_path / "store")))
    )
    assert {
        key: session.conf.get(key) for key in WRITE_TUNING_CONF
    } == WRITE_TUNING_CONF


def test_merge_delivery_aggregates_only_after_shuffle(spark, odd_inputs, store):
    with executed_plans(spark) as plans:
        current_weeks.merge_delivery(odd_inputs, store, "start")
    plan_tree = plans[-1].split("== Initial Plan ==")[-1].split("\n\n")[0]
    after_shuffle, _, before_shuffle = plan_tree.partition(" Exchange ")
    assert (
        "HashAggregate" in after_shuffle
        and before_shuffle
        and "HashAggregate" not in before_shuffle
    )


def test_stored_tables_are_compressed_with_zstd(spark, store):
    (file,) = store.write("table", spark.range(10, numPartitions=1)).inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
