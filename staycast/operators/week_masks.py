"""Bitmasks of listed and closed weeks, with one row per property and year.

Joining against the masks instead of the availability lines shuffles about 50 times fewer rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.numbers import null_to_zero


def build_week_masks(availability: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate availability lines into ``listed`` and ``closed`` bitmasks, plus any ``extra_aggs``.

    A week is listed if it has a line, and closed if any of its lines has zero or null availability.
    """
    return availability.groupBy(
        CODE_COLUMN, "year", _mask_index().alias("mask_no")
    ).agg(
        F.bit_or(_week_bit()).alias("listed"),
        F.bit_or(F.when(null_to_zero("availability") == 0, _week_bit())).alias(
            "closed"
        ),
        *extra_aggs,
    )


def add_week_status(df: DataFrame, masks: DataFrame) -> DataFrame:
    """Add boolean ``listed`` and ``closed`` columns, looked up by property code, year and week."""
    status_cols = [
        (null_to_zero(name).bitwiseAND(_week_bit()) != 0).alias(name)
        for name in ("listed", "closed")
    ]
    joined = df.withColumn("mask_no", _mask_index()).join(
        masks, [CODE_COLUMN, "year", "mask_no"], "left"
    )
    return joined.select(*df.columns, *status_cols)


def _mask_index() -> Column:
    """Return the index of the week's mask. Almost always 0; week numbers outside 0 to 63 use additional masks."""
    return F.shiftright("week", 6)


def _week_bit() -> Column:
    return F.expr("shiftleft(1L, week & 63)")
