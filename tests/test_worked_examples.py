"""Tests for reports using small synthetic inputs and hand-calculated expected values."""

from collections.abc import Callable
from datetime import date
from math import nan, sqrt

import pytest

from staycast import cli
from staycast.functions.codes import CODE_COLUMN
from staycast.operators import splits
from tests.compare import to_sorted_tuples
from tests.odd_tables import write_tables


@pytest.fixture
def check(spark, tmp_path) -> Callable:
    def check_report(
        name: str, tables: dict[str, list[dict]], expected: list[tuple], **options
    ) -> None:
        actual = to_sorted_tuples(
            cli.discover_reports()[name](
                spark, write_tables(tmp_path, tables), **options
            )
        )
        assert actual == [pytest.approx(row) for row in expected]

    return check_report


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    column_names = [CODE_COLUMN if name == "code" else name for name in columns.split()]
    return [dict(zip(column_names, row, strict=True)) | common_fields for row in values]


def losses(
    run_id: int,
    fold: int,
    rmse_by_iter: dict[int, float | None],
    log_name: str = "test",
) -> list[dict]:
    return rows(
        "iter rmse", *rmse_by_iter.items(), run_id=run_id, fold=fold, log_name=log_name
    )


def make_booking_rows(*values: tuple, status: str = "BOOKING") -> list[dict]:
    return rows(
        "booking_id code arrival_date departure_date gbv",
        *values,
        booking_status=status,
    )


def make_weekly_tables(
    type_by_code: dict[str, int | None], weeks: list[tuple]
) -> dict[str, list[dict]]:
    """Tables in which each of ``weeks`` (code, year, week, availability, nights, revenue) is one line.

    Weeks 1 to 3 start on 2, 9 and 16 February of each year.
    """
    calendar = [
        (year, week, date(year, 2, 7 * week - 5))
        for year in (2018, 2019, 2020)
        for week in (1, 2, 3)
    ]
    bookings = [
        (
            booking_id,
            code,
            str(date(year, 2, 7 * week - 5)),
            str(date(year, 2, 7 * week - 5 + nights)),
            revenue,
        )
        for booking_id, (code, year, week, _, nights, revenue) in enumerate(weeks)
        if nights
    ]
    properties = [
        (code, code[:2], accommodation_type)
        for code, accommodation_type in type_by_code.items()
    ]
    return {
        "week_calendar": rows("year week week_start", *calendar),
        "accommodations": rows("code country accommodation_type", *properties),
        "weekly_availability": rows(
            "line_id code year week availability",
            *((n, *w[:4]) for n, w in enumerate(weeks)),
        ),
        "bookings": make_booking_rows(*bookings),
    }


def test_early_stopping_does_not_count_ties_as_improvement(check):
    logs = (
        losses(1, 0, {0: 5.0, 5: 4.0, 10: 4.0, 24: 4.5, 25: 4.2, 30: 3.0, 40: nan}) * 2
    )
    logs += (
        losses(1, 0, {50: 1.0}, "learn")
        + losses(2, 1, {0: 2.0, 20: 1.0})
        + losses(3, 0, {0: None})
    )
    expected = [
        (1, 0, 20, 25, True, 5, 4.0, 5),
        (1, 0, 500, 30, False, 30, 3.0, 0),
        (2, 1, 20, 20, False, 20, 1.0, 0),
        (2, 1, 500, 20, False, 20, 1.0, 0),
    ]
    check("early_stopping_points", {"training_logs": logs}, expected)


def test_best_iteration_requires_all_folds_and_picks_earliest_on_ties(check):
    logs = losses(1, 1, {0: 9.0, 1: 3.0, 2: 4.0, 3: 0.5}) * 2 + losses(
        1, 2, {0: 9.0, 1: 5.0, 2: 4.0, 3: nan}
    )
    logs += (
        losses(1, 3, {0: None})
        + losses(2, 0, {0: 7.0, 1: 6.0})
        + losses(3, 1, {0: 1.0})
        + losses(3, 2, {1: 1.0})
    )
    check(
        "cv_best_iteration",
        {"training_logs": logs},
        [(1, 2, 1, 4.0, sqrt(2)), (2, 1, 1, 6.0, None)],
    )


def test_leaderboard_breaks_ties_by_run_id(check):
    runs = [
        (1, "DE", 0.1),
        (2, "DE", nan),
        (3, "DE", 0.1),
        (4, "de", 0.1),
        (5, "DE", 0.1),
    ]
    tables = {
        "training_runs": rows(
            "run_id country learning_rate",
            *runs,
            target="revenue",
            iterations=9,
            tree_depth=4,
        ),
        "training_logs": sum(
            (
                losses(run, 0, {run: loss})
                for run, loss in enumerate((8.0, 5.0, 5.0, 9.0), 1)
            ),
            [],
        ),
    }
    expected = [
        ("DE", "revenue", 1, 0.1, None, 9, 4, 1, 8.0, 5.0, 3),
        ("DE", "revenue", 2, None, None, 9, 4, 2, 5.0, 5.0, 1),
        ("DE", "revenue", 3, 0.1, None, 9, 4, 3, 5.0, 5.0, 2),
        ("de", "revenue", 4, 0.1, None, 9, 4, 4, 9.0, 9.0, 1),
    ]
    check("run_leaderboard", tables, expected)


def test_key_audit_counts_null_malformed_unknown_and_duplicate_keys(check):
    known, unknown = "DE-12345-01", "FR-00000-00"
    tables = {
        "accommodations": rows("code", (known,)),
        "bookings": rows(
            "booking_id code",
            (1, known),
            (1, known),
            (2, None),
            (3, known.lower()),
            (4, f"{known}\n"),
        ),
        "weekly_availability": rows(
            "code week", (known, 1), (known, 1), (known, 2), (unknown, 1), year=2019
        ),
        "blockings": rows("code start_date", (unknown, None), (unknown, None)),
    }
    expected = [
        ("blockings", 2, 0, 0, 1, 1, 2, 1),
        ("bookings", 5, 1, 2, 3, 2, 2, 1),
        ("elevation_responses", 0, 0, 0, 0, 0, 0, 0),
        ("weekly_availability", 4, 0, 0, 2, 1, 3, 1),
    ]
    check("input_key_audit", tables, expected)


def test_ledger_totals_prorate_stays_across_year_boundary(check):
    bookings = make_booking_rows(
        (1, "DE-1", "2018-12-30", "2019-01-04", 500.0),
        (2, "DE-1", "2019-05-01", "2019-05-03", None),
        (3, "DE-2", "2019-12-31", "2020-01-02", 80.0),
        (4, "DE-9", "2019-05-01", "2019-05-03", 70.0),
    )
    tables = {
        "accommodations": rows(
            "code total2018 total2019", ("DE-1", 100.0, 600.0), ("DE-2", nan, 0.0)
        ),
        "bookings": bookings
        + make_booking_rows(
            (5, "DE-1", "2019-06-01", "2019-06-03", 90.0), status="CANCELLED"
        ),
    }
    expected = [
        ("DE-1", 2018, 100.0, 2, 200.0, 2.0),
        ("DE-1", 2019, 600.0, 5, 300.0, 0.5),
        ("DE-2", 2018, None, 0, 0.0, None),
        ("DE-2", 2019, 0.0, 1, 40.0, None),
    ]
    check("ledger_totals_check", tables, expected)


def test_overbooking_distinguishes_overlaps_from_duplicates_and_ignores_changeover_day(
    check,
):
    bookings = make_booking_rows(
        (1, "DE-1", "2019-05-01", "2019-05-04", 300.0),
        (2, "DE-1", "2019-05-03", "2019-05-05", 40.0),
        (3, "DE-1", "2019-05-05", "2019-05-06", 10.0),
        *[(4, "DE-2", "2019-05-03", "2019-05-04", None)] * 3,
        (5, "de-2", "2019-05-03", "2019-05-04", 10.0),
    )
    night = date(2019, 5, 3)
    expected = [
        ("DE-1", night, 2, 2, 1, 2, "overlap", 120.0),
        ("DE-2", night, 3, 1, 4, 4, "repeat", 0.0),
    ]
    check("overbooked_nights", {"bookings": bookings}, expected)


def test_seasonal_index_is_independent_of_open_property_mix(check):
    """Week 2 has twice the occupancy of week 1, and DE-2 three times that of DE-1, so the indexes are 2/3 and 4/3."""
    weeks = [("DE-1", 2019, 2, 1.0, 2, 9.0), ("FR-1", 2019, 1, 1.0, 0, 0.0)]
    weeks += [
        ("DE-2", year, week, 1.0, 3 * week, 9.0)
        for year in (2018, 2019)
        for week in (1, 2)
    ]
    expected = [
        ("DE", 1, 2, 3 / 7, 2 / 3),
        ("DE", 2, 3, 2 / 3, 4 / 3),
        ("FR", 1, 1, 0.0, None),
    ]
    check(
        "seasonal_index_fit",
        make_weekly_tables({"DE-1": 1, "DE-2": 1, "FR-1": 1}, weeks),
        expected,
    )


def test_seasonal_baseline_averages_open_weeks_from_prior_years(check):
    weeks = [
        ("DE-1", 2018, 1, 1.0, 7, 700.0),
        ("DE-1", 2019, 1, 0.5, 1, 90.0),
        ("DE-2", 2018, 1, 1.0, 0, 0.0),
        ("DE-3", 2019, 1, 1.0, 7, 999.0),
        ("DE-2", 2018, 1, 0.0, 0, 0.0),
        ("DE-1", 2020, 1, 1.0, 7, 800.0),
        ("DE-4", 2018, 1, 1.0, 7, 500.0),
    ]
    expected = [
        ("DE", "DE-1", 2018, 1, 0, 1, 1.0, 700.0, 1.0, 2, 350.0, 0.5),
        ("DE", "DE-1", 2019, 1, 1, 1, 0.5, 90.0, 1 / 7, 2, 350.0, 0.5),
        ("DE", "DE-2", 2018, 1, 2, 1, 1.0, 0.0, 0.0, 2, 350.0, 0.5),
        ("DE", "DE-3", 2019, 1, 3, 2, 1.0, 999.0, 1.0, 0, 0.0, 0.0),
    ]
    check(
        "seasonal_baseline_forecast",
        make_weekly_tables({"DE-1": 1, "DE-2": 1, "DE-3": 2, "DE-4": None}, weeks),
        expected,
    )


def test_grid_index_rounds_half_toward_positive_infinity(check):
    locations = [
        ("a", 1 / 32, -1 / 32),
        ("b", 90.0, -180.0),
        ("c", 0.0, 0.001),
        ("d", 90.5, 0.0),
        ("e", 1.0, nan),
    ]
    cells = [(38, -37, 12.5), (38, -37, 12.5), (108_000, -216_000, nan), (0, 0, 7.0)]
    tables = {
        "accommodations": rows("code latitude longitude", *locations),
        "elevation_grid": rows("lat_idx lon_idx elevation", *cells),
    }
    expected = [
        ("a", 38, -37, True, 12.5),
        ("b", 108_000, -216_000, True, None),
        ("c", 0, 1, False, None),
        ("d", None, None, False, None),
        ("e", None, None, False, None),
    ]
    check("grid_elevation_lookup", tables, expected)


def test_zero_or_missing_input_affects_only_dependent_listing_ratios(check):
    listings = rows(
        "listing_id accommodates beds bathrooms guests_included price price_avg price_std cleaning_fee extra_people",
        *[(1, 4, 2, 1, 1, 80, 100, 8, 20, 0)] * 2,
        (2, 4, 0, 1, 2, 50, nan, None, 5, 5),
        (3, 0, 1, 1, 1, 0, 9, 9, 9, 9),
    )
    expected = [
        *[(1, 2.0, 0.5, 0.25, 25.0, 10.0, 25.0, 0.0)] * 2,
        (2, None, None, 0.5, None, None, 10.0, 10.0),
        (3, 0.0, 1.0, None, None, None, None, None),
    ]
    check("listing_ratios", {"listings": listings}, expected)


def test_listed_weeks_count_duplicates_and_weeks_outside_calendar(check):
    records = [
        (2019, 1, 1.0),
        (2019, 1, 0.0),
        (2018, 1, nan),
        (2019, 0, 2.0),
        (2019, 65, None),
    ]
    availability = rows(
        "code year week availability",
        *[("DE-1", *row) for row in records],
        ("de-1", 2019, 1, None),
    )
    check(
        "listed_weeks",
        {"weekly_availability": availability},
        [("DE-1", 5, 4, 1, 1.0), ("de-1", 1, 1, 0, None)],
    )


def test_coastline_keeps_only_points_within_inclusive_bounding_box(check):
    points = "-10.584508 36.080757,-10.584509 50,31.264336 50,0 36.080756),(0 71.147964,31.264335 71.147963,1 50,1 50"
    expected = [
        (7, 1, -10.584508, 36.080757),
        (7, 6, 31.264335, 71.147963),
        (7, 7, 1.0, 50.0),
        (7, 8, 1.0, 50.0),
    ]
    shapes = rows("shape_id wkt", (7, f"MULTILINESTRING (({points}))"))
    check("europe_coastline", {"coastline_shapes": shapes}, expected)


@pytest.fixture(scope="module")
def code_on(spark) -> dict[tuple[str, str], str]:
    """Map each (country, split) pair to a sample accommodation code."""
    codes_df = spark.range(100).selectExpr(
        f"concat(if(id % 2 = 0, 'DE-', 'FR-'), id) AS {CODE_COLUMN}"
    )
    return {
        (row[CODE_COLUMN][:2], row.side): row[CODE_COLUMN]
        for row in splits.assign_group_split(codes_df).collect()
    }
