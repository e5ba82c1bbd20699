"""Blocked periods, when a property is unavailable for rent, from both the owner and the migrated sources."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.dates import (
    parse_day_first_date,
    count_days_inclusive,
    epoch_day_range,
)
from staycast.functions.numbers import sum_or_zero
from staycast.operators.day_masks import (
    MAX_BLOCK_DAYS,
    split_into_blocks,
    first_day_in_mask,
    last_day_in_mask,
)
from staycast.operators.rows import join_group_stats
from staycast.operators.stays import build_stay_ranges

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_blocked_periods(blockings: DataFrame, as_of: datetime.date) -> DataFrame:
    """Add ``first_day`` and ``last_day``, capping ``last_day`` at a horizon one year after ``as_of``.

    Periods that are unparseable, inverted or start on or after the horizon get an empty or null range.
    """
    horizon = F.add_months(F.lit(as_of), 12)
    start, end = F.col("first_day"), F.col("last_day")
    parsed = {
        "first_day": parse_day_first_date(F.col("start_date")),
        "last_day": parse_day_first_date(F.col("end_date")),
    }
    clipped = {
        "first_day": F.when(start < horizon, start),
        "last_day": F.when(end > horizon, horizon).otherwise(end),
    }
    return blockings.withColumns(parsed).withColumns(clipped)


def blocked_days(blockings: DataFrame, as_of: datetime.date) -> DataFrame:
    """Explode each period into one row per day, including both ends. Overlapping days are not deduplicated."""
    blocked_date = F.date_from_unix_date("day")
    return (
        parse_blocked_periods(blockings, as_of)
        .withColumn(
            "day", F.explode(epoch_day_range(F.col("first_day"), F.col("last_day")))
        )
        .select(
            CODE_COLUMN,
            "origin",
            blocked_date.alias("blocked_date"),
            F.year(blocked_date).alias("year"),
            F.month(blocked_date).alias("month"),
        )
    )


def count_blocked_days_by_month(
    blockings: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Count ``blocked_days`` rows per calendar month across all years, returning twelve rows per property code.

    Periods are split at month boundaries instead of exploded into days, and only one row per code is shuffled.
    """
    start, end = F.col("first_day"), F.col("last_day")
    month_starts = F.when(
        start <= end,
        F.sequence(F.trunc(start, "month"), end, F.expr("interval 1 month")),
    )
    month_segments = (
        parse_blocked_periods(blockings, as_of)
        .withColumn("month_start", F.explode_outer(month_starts))
        .select(
            CODE_COLUMN,
            F.month("month_start").alias("month"),
            count_days_inclusive(
                F.greatest(start, "month_start"),
                F.least(end, F.last_day("month_start")),
            ).alias("days"),
        )
    )
    monthly_totals = [
        sum_or_zero(F.when(F.col("month") == month, F.col("days")))
        for month in range(1, 13)
    ]
    return (
        month_segments.groupBy(CODE_COLUMN)
        .agg(F.array(*monthly_totals).alias("totals"))
        .select(CODE_COLUMN, F.posexplode("totals").alias("position", "blocked_days"))
        .select(
            CODE_COLUMN,
            (F.col("position") + 1).alias("month"),
            F.get(F.lit(list(MONTH_NAMES)), "position").alias("month_name"),
            "blocked_days",
        )
    )


def find_stays_on_blocked_days(
    bookings: DataFrame, blockings: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return bookings on blocked days, with distinct and blocked night counts and the first and last blocked dates.

    Both sides are aggregated into day bitmasks before the join. This merges duplicates and overlaps, so a
    booking joins to one mask per block of days instead of to every blocked period of its property.
    """
    blocked_masks = _build_day_masks(
        parse_blocked_periods(blockings, as_of), "first_day", "last_day", [CODE_COLUMN]
    )
    booked_masks = _build_day_masks(
        build_stay_ranges(bookings),
        "arrival_date",
        "last_night",
        [CODE_COLUMN, "booking_id"],
    )
    overlap_mask = F.col("mask").bitwiseAND(F.col("blocked_mask"))
    return (
        join_group_stats(
            booked_masks,
            blocked_masks.withColumnRenamed("mask", "blocked_mask"),
            [CODE_COLUMN, "block"],
        )
        .groupBy(CODE_COLUMN, "booking_id")
        .agg(
            F.sum(F.bit_count("mask")).alias("n_nights"),
            F.sum(F.bit_count(overlap_mask)).alias("blocked_nights"),
            F.min(first_day_in_mask(overlap_mask, MAX_BLOCK_DAYS)).alias(
                "first_blocked"
            ),
            F.max(last_day_in_mask(overlap_mask, MAX_BLOCK_DAYS)).alias("last_blocked"),
        )
        .where(F.col("blocked_nights") > 0)
    )


def _build_day_masks(
    ranges: DataFrame, start_col: str, end_col: str, by: list[str]
) -> DataFrame:
    segments = split_into_blocks(ranges, start_col, end_col, MAX_BLOCK_DAYS)
    return segments.groupBy(*by, "block").agg(F.bit_or("mask").alias("mask"))
