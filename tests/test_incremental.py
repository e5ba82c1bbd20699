"""Streaming and incremental merges match a full batch run, regardless of batching or restarts."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.models.boosting import score
from staycast.operators import quality, stays
from staycast.operators.elevation import (
    join_elevation,
    get_lookup_status,
    filter_valid_responses,
)
from staycast.plans import current_weeks, panel, runs, runs_sql
from staycast.plans.geography import with_elevation
from staycast.streaming import bookings, elevation
from staycast.streaming.feeds import Feed, await_all, read_committed_rows
from tests.compare import assert_same_rows, get_file_mtimes, run_sql, to_sorted_tuples
from tests.odd_tables import make_edge_case_tables, write_table


@pytest.fixture
def run_with_a_crash(store, tmp_path) -> Callable:
    """Stream a shuffled table as three files, simulating a crash between the second batch's write and commit."""

    def run(table: str, start_queries: Callable[[Feed], list]) -> None:
        rows = make_edge_case_tables()[table]
        source_dir = tmp_path / "feed"
        random.Random(1).shuffle(rows)
        source_dir.mkdir()
        for part in (0, 1):
            write_table(source_dir / f"{part}.parquet", table, rows[part::3])
        await_all(*start_queries(Feed(str(source_dir), files_per_batch=1)))
        for commits_dir in Path(store.path("progress")).glob("*/commits"):
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink(missing_ok=True)
        write_table(source_dir / "2.parquet", table, rows[2::3])
        await_all(*start_queries(Feed(str(source_dir), files_per_batch=1)))

    return run


def test_streamed_nights_and_rejects_match_batch(odd_inputs, store, run_with_a_crash):
    run_with_a_crash(
        "bookings", lambda source: bookings.start_nights_streams(source, store)
    )
    bookings_df = odd_inputs["bookings"]
    assert_same_rows(
        read_committed_rows(store, bookings.NIGHTS),
        stays.explode_booking_nights(bookings_df, ["recorded_at"]),
    )
    assert_same_rows(
        read_committed_rows(store, bookings.REJECTS),
        stays.find_rejected_bookings(bookings_df),
    )


def test_streamed_weekly_performance_matches_batch(odd_inputs, store, run_with_a_crash):
    calendar_df = odd_inputs["week_calendar"]
    run_with_a_crash(
        "bookings",
        lambda source: [
            bookings.start_weekly_performance_stream(source, calendar_df, store)
        ],
    )
    last_recorded_at = F.max("recorded_at").alias("last_recorded_at")
    expected = stays.aggregate_weekly_totals(
        stays.split_stays_by_week(odd_inputs["bookings"], calendar_df), last_recorded_at
    )
    assert_same_rows(bookings.weekly_performance(store).read(), expected)


def test_streamed_current_bookings_match_batch(odd_inputs, store, run_with_a_crash):
    run_with_a_crash(
        "bookings",
        lambda source: [bookings.start_current_bookings_stream(source, store)],
    )
    booking_window = Window.partitionBy("booking_id")
    history_columns = {
        "first_recorded_at": F.min("recorded_at").over(booking_window),
        "n_states": F.count("*").over(booking_window),
        "is_latest": F.col("recorded_at") == F.max("recorded_at").over(booking_window),
    }
    current_df = bookings.current_bookings(store).read()
    assert_same_rows(
        current_df,
        odd_inputs["bookings"]
        .distinct()
        .withColumns(history_columns)
        .where("is_latest")
        .select(*current_df.columns),
    )


def test_streamed_alerts_cover_weeks_booked_while_closed(
    odd_inputs, store, run_with_a_crash
):
    static_dfs = odd_inputs["week_calendar"], odd_inputs["weekly_availability"]
    run_with_a_crash(
        "bookings",
        lambda source: [
            bookings.start_closed_week_alerts_stream(source, *static_dfs, store)
        ],
    )
    reason = (
        F.when(F.col("line_id").isNull(), "not_listed")
        .otherwise("closed")
        .alias("reason")
    )
    violations_df = (
        panel.plan_weekly_panel(odd_inputs)
        .where(quality.violates_rule("booked_while_closed"))
        .select(*stays.WEEK_KEY, reason)
    )
    nights_df = stays.assign_weeks(
        stays.explode_booking_nights(odd_inputs["bookings"], ["recorded_at"]),
        static_dfs[0],
    )
    expected = (
        nights_df.join(violations_df, list(stays.WEEK_KEY))
        .groupBy("booking_id", "recorded_at", *stays.WEEK_KEY, "reason")
        .agg(F.count_distinct("night").cast("int").alias("n_nights"))
    )
    assert_same_rows(bookings.read_closed_week_alerts(store), expected)


def test_streamed_elevations_match_batch(odd_inputs, store, run_with_a_crash):
    run_with_a_crash(
        "elevation_responses",
        lambda source: [elevation.start_current_elevations_stream(source, store)],
    )
    responses_df = odd_inputs["elevation_responses"]
    expected = join_elevation(
        get_lookup_status(responses_df.select(CODE_COLUMN).distinct(), responses_df),
        filter_valid_responses(responses_df),
    )
    current_df = elevation.current_elevations(store).read()
    assert_same_rows(current_df, expected.select(*current_df.columns))


def test_current_weeks_merge_is_idempotent_and_order_independent(odd_inputs, store):
    for part, is_new in ((2, True), (0, True), (2, False), (1, True)):
        delivery = odd_inputs.using(
            bookings=odd_inputs["bookings"].where(F.pmod("booking_id", 3) == part),
            weekly_availability=odd_inputs["weekly_availability"].where(
                F.col("line_id") % 3 == part
            ),
        )
        assert current_weeks.merge_delivery(delivery, store, f"part {part}") == is_new
    latest_first_window = Window.partitionBy(*stays.WEEK_KEY).orderBy(F.desc("line_id"))
    expected = (
        panel.plan_weekly_panel(odd_inputs)
        .withColumn("age", F.row_number().over(latest_first_window))
        .where("age = 1")
    )
    current_df = current_weeks.current_weeks(store).read()
    assert_same_rows(current_df, expected.select(*current_df.columns))


def test_run_log_is_append_only(odd_inputs, odd_dir, store):
    runs.append_new_runs(
        odd_inputs.using(training_runs=odd_inputs["training_runs"].where("run_id < 5")),
        store,
    )
    first_mtimes = get_file_mtimes(store.root)
    runs.append_new_runs(odd_inputs, store)
    second_mtimes = get_file_mtimes(store.root)
    log_df = runs.append_new_runs(odd_inputs, store)
    assert (
        first_mtimes.items()
        < second_mtimes.items()
        == get_file_mtimes(store.root).items()
    )
    assert to_sorted_tuples(log_df.groupBy("batch_no").agg(F.max("run_id"))) == [
        (1, 4),
        (2, 13),
    ]
    assert_same_rows(log_df.drop("batch_no"), run_sql(odd_dir, runs_sql.RUN_OUTCOMES))
