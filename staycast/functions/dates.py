"""Strict date parsing that returns null on invalid input, and date range arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\z"


def parse_iso_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, or return null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse the whole string as a ``d-M-yyyy`` date with optional zero padding, or return null if invalid."""
    return F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def to_epoch_day(date: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(date)


def epoch_day_range(start_date: Column, end_date: Column) -> Column:
    """Return the epoch days from ``start_date`` to ``end_date`` inclusive, or null if the range is empty."""
    return F.when(
        start_date <= end_date,
        F.sequence(to_epoch_day(start_date), to_epoch_day(end_date)),
    )


def to_date_bucket(date: Column | str, bucket_days: int) -> Column:
    """Return the index of the date's bucket, using fixed-width buckets of ``bucket_days`` days."""
    return F.floor(to_epoch_day(date) / bucket_days).cast("int")


def date_bucket_range(start_date: Column, end_date: Column, bucket_days: int) -> Column:
    """Return the indices of the buckets that overlap the inclusive date range, or null if the range is empty."""
    return F.when(
        start_date <= end_date,
        F.sequence(
            to_date_bucket(start_date, bucket_days),
            to_date_bucket(end_date, bucket_days),
        ),
    )


def count_days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date`` inclusive."""
    return F.datediff(end_date, start_date) + 1
