"""Date ranges encoded as bitmasks, which can be merged and intersected without exploding them into days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import to_epoch_day, date_bucket_range

# Leave the sign bit of a long unused so that masks are never negative.
MAX_BLOCK_DAYS = 63


def split_into_blocks(
    ranges: DataFrame, start_col: str, end_col: str, block_days: int
) -> DataFrame:
    """Split each range into one row per ``block`` of days it overlaps, clipping its start and end to the block.

    Bit i of the row's ``mask`` is set if the range covers day i of the block.
    """
    block_start = F.col("block") * block_days
    offsets = {
        "_low": F.greatest(to_epoch_day(start_col) - block_start, F.lit(0)),
        "_high": F.least(to_epoch_day(end_col) - block_start, F.lit(block_days - 1)),
    }
    segment_columns = {
        start_col: F.date_from_unix_date(block_start + F.col("_low")),
        end_col: F.date_from_unix_date(block_start + F.col("_high")),
        "mask": F.expr("shiftleft(-1L, _low) & shiftrightunsigned(-1L, 63 - _high)"),
    }
    blocks = F.explode(date_bucket_range(F.col(start_col), F.col(end_col), block_days))
    return (
        ranges.withColumn("block", blocks)
        .withColumns(offsets)
        .withColumns(segment_columns)
        .drop(*offsets)
    )


def first_day_in_mask(mask: Column, block_days: int) -> Column:
    """Return the earliest date set in ``mask`` for the row's ``block``, or null if the mask is empty."""
    lowest_bit = mask.bitwiseAND(-mask)
    return last_day_in_mask(lowest_bit, block_days)


def last_day_in_mask(mask: Column, block_days: int) -> Column:
    """Return the latest date set in ``mask`` for the row's ``block``, or null if the mask is empty."""
    highest_bit_index = F.length(F.bin(mask)) - 1
    return F.when(
        mask != 0,
        F.date_from_unix_date(F.col("block") * block_days + highest_bit_index),
    )
