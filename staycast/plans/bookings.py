"""Nightly and weekly booking reports, and data quality audits of the pipeline that builds them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.codes import CODE_COLUMN
from staycast.operators import audits, outliers, pace, stays
from staycast.operators.profile import REPORTED_PERCENTILES
from staycast.operators.quantiles import approx_quantiles
from staycast.sources.inputs import init_job
from staycast.sources.store import Store

REJECTED_BOOKINGS = "rejected_bookings"

# Expected unique key of each export.
EXPORT_KEYS = {
    "bookings": ("booking_id",),
    "weekly_availability": (CODE_COLUMN, "year", "week"),
    "blockings": (CODE_COLUMN, "start_date", "end_date"),
    "elevation_responses": (CODE_COLUMN,),
}


def booking_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each confirmed booking into one row per night, splitting its value evenly."""
    return stays.explode_booking_nights(init_job(spark, data_dir)["bookings"])


def rejected_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write confirmed bookings that yield no nights, with a rejection reason, so their value stays traceable."""
    rejected = stays.find_rejected_bookings(init_job(spark, data_dir)["bookings"])
    return Store.scratch(spark).write(REJECTED_BOOKINGS, rejected)


def nights_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join booked nights to calendar weeks to expose unmatched and double-counted nights."""
    inputs = init_job(spark, data_dir)
    nights = stays.explode_booking_nights(inputs["bookings"], carry=())
    return stays.assign_weeks(nights, inputs["week_calendar"]).select(
        *nights.columns, "year", "week", "week_start", "week_end"
    )


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and occupancy per property and business calendar week."""
    inputs = init_job(spark, data_dir)
    return stays.weekly_performance(inputs["bookings"], inputs["week_calendar"])


def booking_pace(
    spark: SparkSession, data_dir: str, as_of: date = date(2020, 3, 1)
) -> DataFrame:
    """Compute the cumulative share of revenue booked per country, arrival week and lead time in weeks."""
    inputs = init_job(spark, data_dir)
    return pace.compute_booking_pace(inputs["bookings"], inputs["week_calendar"], as_of)


def property_drill_down(
    spark: SparkSession, data_dir: str, code: str | None = None, week: int = 32
) -> DataFrame:
    """Break down a property's metrics for a week number by booking. Defaults to the most-booked property."""
    inputs = init_job(spark, data_dir)
    bookings = inputs["bookings"]
    code = audits.find_most_booked_code(bookings) if code is None else code
    return audits.get_week_booking_contributions(
        bookings, inputs["week_calendar"], code, week
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile confirmed booking value per country with rejected, out-of-calendar, double-counted and weekly revenue."""
    inputs = init_job(spark, data_dir)
    return audits.reconcile_revenue(inputs["bookings"], inputs["week_calendar"])


def ledger_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each property's 2018 and 2019 ledger totals with the revenue from its booked nights."""
    inputs = init_job(spark, data_dir)
    return audits.ledger_totals_check(
        inputs["accommodations"], inputs["bookings"], years=(2018, 2019)
    )


def overbooked_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nights that push occupancy above 1, distinguishing overlapping bookings from duplicate rows."""
    return audits.overbooked_nights(init_job(spark, data_dir)["bookings"])


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw exports for null, malformed or unknown codes and duplicate keys."""
    inputs = init_job(spark, data_dir)
    return audits.audit_keys(
        {table: inputs[table] for table in EXPORT_KEYS},
        EXPORT_KEYS,
        inputs["accommodations"],
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate revenue quantiles for booked weeks per country and year."""
    quantiles = approx_quantiles(
        weekly_performance(spark, data_dir),
        "revenue",
        REPORTED_PERCENTILES,
        ["country", "year"],
    )
    return quantiles.withColumnsRenamed({"n_values": "n_weeks", "quantile": "revenue"})


def approx_booked_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of booked properties and bookings per country: weekly, yearly and overall."""
    inputs = init_job(spark, data_dir)
    return audits.estimate_booking_volume(
        stays.split_stays_by_week(inputs["bookings"], inputs["week_calendar"])
    )


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier bounds and counts for nightly revenue per country, using approximate quantiles."""
    nights = booking_nights(spark, data_dir)
    bounds = outliers.compute_outlier_bounds(
        nights, "revenue", ["country"], exact=False
    )
    report = outliers.build_outlier_report(
        nights, bounds, "revenue", ["country"]
    ).withColumnRenamed("n_values", "n_nights")
    return report.select(
        "country",
        "n_nights",
        "q15",
        "q85",
        "lower_bound",
        "upper_bound",
        "n_below",
        "n_above",
    )
