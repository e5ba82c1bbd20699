"""Null-aware arithmetic and deterministic pseudo-random numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. The exports use NaN for missing values, but Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value.cast("double")) < math.inf


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return null_to_zero(F.sum(value))


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudo-random value in [0, 1) that depends only on the seed and the keys.

    ``rand`` depends on partitioning, so a rerun or a task retry could produce different values.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def row_hash(*cols: Column | str) -> Column:
    """Return a 64-bit hash of the columns. Unlike Spark's built-in hashes, it depends on which columns are null."""
    return F.xxhash64(*cols, *map(F.isnull, cols))


def rows_checksum(*cols: Column | str) -> Column:
    """Aggregate function: return an order-independent checksum that detects changed, added and removed rows.

    The checksum is additive, so partial checksums sum to that of the whole table. Each hash is split into three bit
    fields whose sums fit in a long for up to 2**41 rows; summing a wide decimal would decode and encode it per row.
    """
    hash_value, radix = row_hash(*cols), 2**22
    bit_fields = (
        F.shiftright(hash_value, 44),
        F.shiftright(hash_value, 22).bitwiseAND(radix - 1),
        hash_value.bitwiseAND(radix - 1),
    )
    high, middle, low = (F.sum(field).cast("decimal(38)") for field in bit_fields)
    return (high * radix + middle) * radix + low
