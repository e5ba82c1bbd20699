"""Example-based and invariant tests for the pipeline from bookings to the cleaned panel."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from staycast.operators import audits, blockings, panel, quality, stays
from staycast.plans.panel import plan_weekly_panel
from staycast.sources.figures import create_dataframe
from staycast.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows, to_sorted_tuples

CODE = "DE-00001-01"


def create_bookings_df(spark, *periods):
    rows = [
        (CODE, booking_id, None, None, arrival, departure, None, gbv, "BOOKING")
        for booking_id, (arrival, departure, gbv) in enumerate(periods)
    ]
    return create_dataframe(spark, rows, SCHEMAS["bookings"])


def create_calendar_df(spark, *week_starts):
    return create_dataframe(
        spark,
        [(2019, week, start) for week, start in enumerate(week_starts, 1)],
        SCHEMAS["week_calendar"],
    )


def test_stay_is_prorated_across_weeks(spark):
    calendar_df = create_calendar_df(spark, date(2018, 12, 31), date(2019, 1, 7))
    weekly_df = stays.weekly_performance(
        create_bookings_df(spark, ("2019-01-04", "2019-01-09", 500.0)), calendar_df
    )
    assert to_sorted_tuples(
        weekly_df.select("week", "revenue", "days_booked", "occupancy")
    ) == [
        (1, 300, 3, 3 / 7),
        (2, 200, 2, 2 / 7),
    ]


def test_counts_nights_in_every_matching_week_and_drops_unmatched_nights(spark):
    calendar_df = create_calendar_df(spark, date(2019, 1, 1), date(2019, 1, 5))
    weekly_df = stays.weekly_performance(
        create_bookings_df(spark, ("2018-12-30", "2019-01-07", 80.0)), calendar_df
    )
    assert to_sorted_tuples(weekly_df.select("week", "revenue", "days_booked")) == [
        (1, 60, 6),
        (2, 20, 2),
    ]


def test_occupancy_exceeds_one_for_overlapping_stays(spark):
    bookings_df = create_bookings_df(
        spark, ("2019-01-01", "2019-01-08", None), ("2019-01-01", "2019-01-08", None)
    )
    weekly_df = stays.weekly_performance(
        bookings_df, create_calendar_df(spark, date(2019, 1, 1))
    )
    assert to_sorted_tuples(weekly_df.select("revenue", "occupancy")) == [(0, 2)]


def test_range_based_weekly_totals_match_exploded_nights(odd_inputs):
    nights_df = stays.assign_weeks(
        stays.explode_booking_nights(odd_inputs["bookings"]),
        odd_inputs["week_calendar"],
    )
    expected_df = stays.aggregate_weekly_totals(
        nights_df.where(F.col("week").isNotNull()).withColumn("days_booked", F.lit(1))
    )
    assert_same_rows(
        stays.weekly_performance(odd_inputs["bookings"], odd_inputs["week_calendar"]),
        expected_df,
    )


def test_weekly_revenue_reconciles_with_confirmed_gbv(odd_inputs):
    for row in audits.reconcile_revenue(
        odd_inputs["bookings"], odd_inputs["week_calendar"]
    ).collect():
        expected_revenue = (
            row.confirmed_gbv
            - row.rejected_gbv
            - row.outside_revenue
            + row.overlap_revenue
        )
        assert row.weekly_revenue == pytest.approx(expected_revenue, abs=1e-6)


def test_booked_week_without_availability_record_is_treated_as_closed(
    spark, odd_inputs
):
    weekly_df = stays.weekly_performance(
        create_bookings_df(spark, ("2019-01-01", "2019-01-02", 9.0)),
        create_calendar_df(spark, date(2019, 1, 1)),
    )
    availability_df = create_dataframe(
        spark, [(1, CODE, 2019, 65, 1.0)], SCHEMAS["weekly_availability"]
    )
    flagged_df = quality.flag_corrupt(
        panel.build_weekly_panel(
            weekly_df, availability_df, odd_inputs["accommodations"]
        )
    )
    assert to_sorted_tuples(
        flagged_df.select("week", "line_id", "availability", "revenue", "reasons")
    ) == [
        (1, None, 0, 9, ["booked_while_closed"]),
        (65, 1, 1, 0, []),
    ]


def test_removes_only_rows_that_violate_quality_rules(spark):
    panel_df = create_dataframe(
        spark,
        [
            ("one total missing", 2019, 1.0, 900.0, 1.0, 1, None, 100.0),
            ("open year", 2020, 1.0, 900.0, 1.0, 1, 50.0, 50.0),
            ("closed and empty", 2019, 0.0, 0.0, 0.0, 1, 50.0, 50.0),
            ("two faults", 2019, 0.0, 900.0, 1.0, 1, 50.0, 50.0),
            ("unknown", 2019, None, 0.0, 0.0, None, None, None),
        ],
        "name string, year int, availability double, revenue double, occupancy double, accommodation_type int, "
        "total2018 double, total2019 double",
    )
    assert to_sorted_tuples(
        quality.find_corrupt_rows(panel_df).select("name", "reason")
    ) == [
        ("two faults", "booked_while_closed"),
        ("two faults", "exceeds_totals"),
        ("unknown", "no_availability"),
        ("unknown", "unknown_property"),
    ]
    assert quality.filter_clean_rows(panel_df).count() == 3
    assert to_sorted_tuples(quality.filter_modelling_rows(panel_df).select("name")) == [
        ("one total missing",)
    ]


def test_union_of_clean_and_corrupt_rows_equals_panel(odd_inputs):
    panel_df = plan_weekly_panel(odd_inputs)
    assert_same_rows(
        quality.filter_clean_rows(panel_df).union(
            quality.find_corrupt_rows(panel_df).drop("reason").distinct()
        ),
        panel_df,
    )


def test_country_subset_panel_matches_filtered_full_panel(odd_inputs):
    countries = ["DE", ""]
    assert_same_rows(
        plan_weekly_panel(odd_inputs, countries),
        plan_weekly_panel(odd_inputs).where(F.col("country").isin(countries)),
    )


def test_blocked_days_are_truncated_at_horizon_and_overlaps_count_twice(spark):
    periods = [
        ("25-02-2020", "2-3-2020"),
        ("01-03-2020", "01-03-2020"),
        ("27-02-2021", "31-12-9999"),
        ("01-03-2021", "09-03-2021"),
    ]
    blockings_df = create_dataframe(
        spark, [(CODE, "owner", *period) for period in periods], SCHEMAS["blockings"]
    )
    days_by_month = {
        row.month_name: row.blocked_days
        for row in blockings.count_blocked_days_by_month(
            blockings_df, date(2020, 3, 1)
        ).collect()
    }
    assert days_by_month == {
        **dict.fromkeys(blockings.MONTH_NAMES, 0),
        "Feb": 5 + 2,
        "Mar": 2 + 1 + 1,
    }


def test_detects_blocked_days_at_every_bitmask_position(spark):
    days = [
        date.fromordinal(date(2019, 1, 1).toordinal() + offset) for offset in range(131)
    ]
    one_night_stays_df = create_bookings_df(
        spark, *[(f"{start}", f"{end}", 1.0) for start, end in zip(days, days[1:])]
    )
    blockings_df = create_dataframe(
        spark, [(CODE, "owner", "1-1-2018", "1-1-2020")], SCHEMAS["blockings"]
    )
    conflicts_df = blockings.find_stays_on_blocked_days(
        one_night_stays_df, blockings_df, date(2020, 3, 1)
    )
    assert to_sorted_tuples(
        conflicts_df.select("first_blocked", "last_blocked", "blocked_nights")
    ) == [(day, day, 1) for day in days[:-1]]
