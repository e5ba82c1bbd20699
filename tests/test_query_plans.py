"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.models.boosting import BoostParams, score_by_key
from staycast.models.features import VECTOR_COLUMN, FeatureSet
from staycast.models.fitting import fit_per_country
from staycast.operators import coast_search, grids
from staycast.operators import panel as panel_operators
from staycast.plans import bookings, geography, panel


def get_query_plan(df: DataFrame) -> str:
    """Return the current physical plan. After an action, this is the final plan chosen by AQE."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def configure(spark) -> Iterator:
    changed_keys = []

    def set_conf(settings: dict[str, str]) -> None:
        changed_keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


def test_weekly_performance_uses_one_pruned_scan_and_one_shuffle(
    spark, odd_dir, configure
):
    plan = get_query_plan(bookings.weekly_performance(spark, odd_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(booking_status,BOOKING)" in plan
    assert "remarks" not in plan
    assert plan.count("RLIKE") == 2, "each of the two dates is parsed once"


def test_country_filter_is_pushed_down_to_scans(odd_inputs, configure):
    scans = [
        line
        for line in get_query_plan(
            panel.plan_weekly_panel(odd_inputs, ["DE"])
        ).splitlines()
        if "FileScan" in line
    ]
    assert all(
        f"StringStartsWith({CODE_COLUMN},DE)" in scan or "week_calendar" in scan
        for scan in scans
    )


def test_panel_branches_share_one_bookings_scan(odd_inputs, configure):
    panel_df = panel.plan_weekly_panel(odd_inputs)
    panel_df.collect()
    assert get_query_plan(panel_df).count("bookings.parquet") == 1


def test_modelling_rows_plan_omits_unlisted_weeks_branch(odd_inputs):
    assert "Union" not in get_query_plan(panel.modelling_rows(odd_inputs))


def test_country_filter_prunes_partitions(odd_inputs, store, configure):
    plan = get_query_plan(
        panel.write_nights(odd_inputs, store).where(F.col("country") == "DE")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*DE", plan)


def test_prepare_train_test_scans_availability_once(spark, odd_inputs, store):
    availability_df = odd_inputs["weekly_availability"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches: Iterator) -> Iterator:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    panel.prepare_train_test(
        odd_inputs.using(
            weekly_availability=availability_df.mapInArrow(
                count_rows, availability_df.schema
            )
        ),
        store,
    )
    assert rows_read.value == availability_df.count()


def test_coast_search_prunes_dense_island_far_from_all_properties(spark, monkeypatch):
    calls = []
    original_child_cells = grids.child_cells

    def child_cells_spy(vertices: DataFrame, scales: list[float]) -> list[DataFrame]:
        calls.append((vertices.count(), len(scales)))
        return original_child_cells(vertices, scales)

    monkeypatch.setattr(grids, "child_cells", child_cells_spy)
    property_df = spark.sql("SELECT 54D AS latitude, 10D AS longitude")
    island_df = spark.range(5000).select(
        (F.col("id") / 1e7 - 40).alias("latitude"), F.lit(120.0).alias("longitude")
    )
    assert (
        coast_search.find_nearest_coast(property_df, property_df.union(island_df))
        .first()
        .distance_from_coast
        == 0
    )
    assert calls == [(1, 2)]


def test_joins_remain_equi_joins_without_auto_broadcast(odd_inputs, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for df in (
        panel.plan_weekly_panel(odd_inputs),
        geography.with_geography(odd_inputs["accommodations"], odd_inputs),
    ):
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|SinglePartition", get_query_plan(df)
        )


def test_both_panel_joins_split_skewed_partitions(spark, odd_inputs, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    row_id = F.col("id")
    code = F.concat(F.lit("FR-"), row_id).alias(CODE_COLUMN)
    week_columns = F.lit(2019).alias("year"), (row_id * 0).cast("int").alias("week")
    availability_df = spark.range(90_000).select(
        row_id.alias("line_id"),
        F.when(row_id % 3 == 0, "FR-0").otherwise(code).alias(CODE_COLUMN),
        *week_columns,
        F.rand(1).alias("availability"),
    )
    weekly_df = spark.range(1000).select(
        code,
        *week_columns,
        *[row_id.alias(name) for name in panel_operators.METRIC_COLUMNS],
    )
    properties_df = spark.range(1000).select(
        code, F.lit("FR").alias("country"), row_id.alias("price")
    )
    panel_df = panel_operators.build_weekly_panel(
        weekly_df, availability_df, properties_df
    )
    assert panel_df.toArrow().num_rows == 90_000 + 333
    assert get_query_plan(panel_df).count("Join(skew=true)") == 2


def test_score_by_key_evaluates_only_matching_model_per_row(spark):
    df = spark.range(40).select(
        "id", (F.col("id") % 2).cast("string").alias("country"), F.col("id").alias("y")
    )
    models = fit_per_country(
        df, FeatureSet(("id",)), {"y": BoostParams(trees=1, depth=1)}, "id"
    )["y"]
    plan = get_query_plan(score_by_key(df, models, F.col("country"), "p"))
    assert (
        plan.count(f"UDF({VECTOR_COLUMN}")
        == plan.count(f"THEN UDF({VECTOR_COLUMN}")
        == 2
    )
