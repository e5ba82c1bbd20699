"""Expand bookings into nights and aggregate them by business calendar week.

A stay is a confirmed booking row with a property code and at least one night. Codes and statuses are not
normalized, and rows are not deduplicated: a duplicate row counts as a second stay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN, extract_country
from staycast.functions.dates import (
    to_date_bucket,
    count_days_inclusive,
    date_bucket_range,
    epoch_day_range,
    parse_iso_date,
)
from staycast.functions.numbers import sum_or_zero

CONFIRMED_STATUS = "BOOKING"
DAYS_PER_WEEK = 7
DATE_COLUMNS = ("arrival_date", "departure_date", "booking_date")
WEEK_KEY = (CODE_COLUMN, "year", "week")


def parse_bookings(bookings: DataFrame) -> DataFrame:
    """Parse the dates of every booking, and add ``country`` and ``bad_dates``, the count of unparseable dates."""
    parsed_dates = {name: parse_iso_date(F.col(name)) for name in DATE_COLUMNS}
    invalid_flags = [
        F.when((F.col(name) != "") & date.isNull(), 1).otherwise(0)
        for name, date in parsed_dates.items()
    ]
    parsed_df = bookings.withColumns({**parsed_dates, "bad_dates": sum(invalid_flags)})
    return parsed_df.select(
        CODE_COLUMN,
        extract_country().alias("country"),
        *parsed_df.drop(CODE_COLUMN).columns,
    )


def filter_confirmed_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("booking_status") == CONFIRMED_STATUS)


def find_rejected_bookings(bookings: DataFrame) -> DataFrame:
    """Return confirmed bookings that are not valid stays, with their raw values and first matching ``reason``."""
    num_nights = F.datediff(
        parse_iso_date(F.col("departure_date")), parse_iso_date(F.col("arrival_date"))
    )
    reason = (
        F.when(F.col(CODE_COLUMN).isNull(), "no_code")
        .when(num_nights > 0, None)
        .when(num_nights == 0, "zero_nights")
        .when(num_nights < 0, "negative_nights")
        .otherwise("bad_date")
    )
    return (
        filter_confirmed_bookings(bookings)
        .select(
            "booking_id",
            CODE_COLUMN,
            "arrival_date",
            "departure_date",
            "gbv",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def add_night_range(bookings: DataFrame) -> DataFrame:
    """Parse the dates, and add ``country``, ``last_night`` and ``nightly_revenue``."""
    return bookings.withColumns(
        {name: parse_iso_date(F.col(name)) for name in DATE_COLUMNS}
    ).withColumns(
        {
            "country": extract_country(),
            "last_night": F.date_sub("departure_date", 1),
            "nightly_revenue": F.try_divide(
                "gbv", F.datediff("departure_date", "arrival_date")
            ),
        }
    )


def build_stay_ranges(bookings: DataFrame) -> DataFrame:
    """Return confirmed bookings that have a property code, each with its range of nights.

    Invalid stays have an empty or null range and are dropped when it is exploded. An explicit filter
    would be pushed below the projection and parse every date a second time.
    """
    return add_night_range(
        filter_confirmed_bookings(bookings).where(F.col(CODE_COLUMN).isNotNull())
    )


def explode_booking_nights(
    bookings: DataFrame, carry: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Explode stays into one row per night, splitting revenue evenly and passing through the ``carry`` columns."""
    epoch_day = F.explode(epoch_day_range(F.col("arrival_date"), F.col("last_night")))
    return (
        build_stay_ranges(bookings)
        .withColumn("day", epoch_day)
        .select(
            "country",
            CODE_COLUMN,
            "booking_id",
            *carry,
            F.date_from_unix_date("day").alias("night"),
            F.col("nightly_revenue").alias("revenue"),
        )
    )


def broadcast_calendar(calendar: DataFrame) -> DataFrame:
    """Broadcast the calendar, which has at most 53 weeks per year regardless of property and booking volume."""
    return F.broadcast(calendar)


def explode_calendar_days(calendar: DataFrame) -> DataFrame:
    """Explode each week into seven rows, one per ``night``. ``week_end`` is exclusive."""
    epoch_day = F.explode(epoch_day_range(F.col("week_start"), _last_day_of_week()))
    return calendar.withColumn("day", epoch_day).select(
        "year",
        "week",
        "week_start",
        F.date_add("week_start", DAYS_PER_WEEK).alias("week_end"),
        F.date_from_unix_date("day").alias("night"),
    )


def assign_weeks(nights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each night to every week that contains it. Nights outside the calendar get one row with a null week."""
    return nights.join(
        broadcast_calendar(explode_calendar_days(calendar)), "night", "left"
    )


def split_stays_by_week(bookings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per stay and overlapping week, with the number of nights and the revenue in that week.

    The overlap is computed from the two date ranges without exploding nights. Bucketing dates into 7-day blocks
    turns the range join into an equi-join: a stay joins on the blocks in which an overlapping week could start.
    """
    weeks = calendar.select(
        "year",
        "week",
        "week_start",
        to_date_bucket("week_start", DAYS_PER_WEEK).alias("block"),
    )
    # Downstream joins would infer this filter for only some consumers, which would prevent exchange reuse.
    weeks = weeks.where(F.col("year").isNotNull() & F.col("week").isNotNull())
    earliest_start = F.date_sub("arrival_date", DAYS_PER_WEEK - 1)
    days_booked = count_days_inclusive(
        F.greatest("arrival_date", "week_start"),
        F.least("last_night", _last_day_of_week()),
    )
    return (
        build_stay_ranges(bookings)
        .withColumn(
            "block",
            F.explode(
                date_bucket_range(earliest_start, F.col("last_night"), DAYS_PER_WEEK)
            ),
        )
        .join(broadcast_calendar(weeks), "block")
        .withColumn("days_booked", days_booked)
        .where(F.col("days_booked") > 0)
        .withColumn("revenue", F.col("nightly_revenue") * F.col("days_booked"))
        .drop("block")
    )


def aggregate_weekly_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate rows, such as those from ``split_stays_by_week``, to property-week totals plus any ``extra_aggs``."""
    days_booked = F.sum("days_booked")
    return df.groupBy("country", *WEEK_KEY).agg(
        sum_or_zero("revenue").alias("revenue"),
        days_booked.alias("days_booked"),
        (days_booked / DAYS_PER_WEEK).alias("occupancy"),
        *extra_aggs,
    )


def weekly_performance(bookings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute revenue, days booked and occupancy for every property-week with at least one booked night.

    A night counts toward every week that contains it, and overlapping stays can push occupancy above 1.
    """
    return aggregate_weekly_totals(split_stays_by_week(bookings, calendar))


def _last_day_of_week() -> Column:
    return F.date_add("week_start", DAYS_PER_WEEK - 1)
