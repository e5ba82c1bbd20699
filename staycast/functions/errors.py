"""Prediction error metrics."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class ZeroActualPolicy(Enum):
    """How to handle division by zero when the actual value is 0."""

    SKIP = "skip"
    """Return null, so that the row is excluded from averages."""

    SENTINEL = "sentinel"
    """Return -1, so that these rows get their own histogram bin."""

    ZERO = "zero"
    """Return 0, or null if the prediction is also 0."""


def ratio(
    predicted: Column,
    actual: Column,
    zero_actual: ZeroActualPolicy = ZeroActualPolicy.SKIP,
) -> Column:
    """Return ``predicted / actual``."""
    return _divide_by_actual(predicted, actual, zero_actual)


def relative_error(
    predicted: Column,
    actual: Column,
    zero_actual: ZeroActualPolicy = ZeroActualPolicy.SKIP,
) -> Column:
    """Return ``(predicted - actual) / actual``."""
    return _divide_by_actual(predicted - actual, actual, zero_actual)


def rmse(predicted: Column, actual: Column) -> Column:
    """Aggregate function: return the root mean squared error over rows where both values are non-null."""
    error = predicted - actual
    return F.sqrt(F.avg(error * error))


def mae(predicted: Column, actual: Column) -> Column:
    """Aggregate function: return the mean absolute error over rows where both values are non-null."""
    return F.avg(F.abs(predicted - actual))


def _divide_by_actual(
    numerator: Column, actual: Column, zero_actual: ZeroActualPolicy
) -> Column:
    quotient = F.try_divide(numerator, actual)
    if zero_actual is ZeroActualPolicy.SENTINEL:
        return F.when(actual == 0, -1.0).otherwise(quotient)
    if zero_actual is ZeroActualPolicy.ZERO:
        return F.when((actual == 0) & (numerator != 0), 0.0).otherwise(quotient)
    return quotient
