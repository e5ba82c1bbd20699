"""Exact and approximate quantiles per group, computed without shuffling a whole group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.rows import join_group_stats

# The rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 10_000


def approx_quantiles(
    rows: DataFrame,
    value: str,
    percents: Sequence[int],
    by: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute ``n_values`` and the approximate ``quantile`` per group and ``percent``.

    Uses a single pass with mergeable sketches, and returns an observed value close to the target rank.
    Percentiles 0 and 100 are exact. Nulls are ignored.
    """
    stats = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.percentile_approx(
                value, [percent / 100 for percent in percents], accuracy
            ).alias("estimates"),
        )
    )
    percent = F.get(F.lit(list(percents)), "position")
    quantile = F.when(percent == 0, F.col("least")).when(
        percent == 100, F.col("greatest")
    )
    return stats.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    ).select(
        *by,
        percent.alias("percent"),
        "n_values",
        quantile.otherwise(F.col("estimate")).alias("quantile"),
    )


def exact_quantiles(
    rows: DataFrame,
    value: str,
    percents: Sequence[int],
    by: Sequence[str],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute ``n_values`` and the exact, linearly interpolated ``quantile`` per group and ``percent``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. To avoid that, a sketch
    first gives lower and upper bounds for each quantile. A second pass only counts the values outside the
    bounds, and sorts the few distinct values within them. Nulls are ignored.
    """
    value_expr = F.col("_value")
    values_df = rows.select(*by, F.col(value).cast("double").alias("_value")).where(
        value_expr.isNotNull()
    )
    collapsed = (
        F.when(value_expr < F.col("low"), -math.inf)
        .when(value_expr > F.col("high"), math.inf)
        .otherwise(value_expr)
    )
    counts = (
        join_group_stats(
            values_df, _estimate_quantile_bounds(values_df, percents, by, accuracy), by
        )
        .select(*by, "_value", F.inline(F.arrays_zip("percent", "low", "high")))
        .groupBy(*by, "percent", collapsed.alias("_value"))
        .count()
    )
    window = Window.partitionBy(*by, "percent")
    cumulative_counts = counts.withColumns(
        {
            "n_values": F.sum("count").over(window),
            "reached": F.sum("count").over(window.orderBy("_value")),
        }
    )
    target_rank = (F.col("n_values") - 1) * F.col("percent") / 100
    lower_value = F.min(F.when(F.col("reached") > F.floor(target_rank), value_expr))
    upper_value = F.min(F.when(F.col("reached") > F.ceil(target_rank), value_expr))
    interpolated = lower_value + (upper_value - lower_value) * (
        target_rank - F.floor(target_rank)
    )
    return cumulative_counts.groupBy(*by, "percent", "n_values").agg(
        F.when(lower_value == upper_value, lower_value)
        .otherwise(interpolated)
        .alias("quantile")
    )


def _estimate_quantile_bounds(
    values_df: DataFrame, percents: Sequence[int], by: Sequence[str], accuracy: int
) -> DataFrame:
    """Return per-group arrays of ``percent`` and of ``low`` and ``high`` bounds guaranteed to contain each quantile.

    The margin is three times the sketch's error. In a group of fewer than ``2 * accuracy`` values it may
    not cover both values adjacent to the target rank, so such groups get infinite bounds.
    """
    margin = 3 / accuracy
    fractions = [
        min(1.0, max(0.0, percent / 100 + offset))
        for offset in (-margin, margin)
        for percent in percents
    ]
    stats = values_df.groupBy(*by).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("_value", fractions, accuracy).alias("edges"),
    )
    infinite_bounds = F.lit([-math.inf] * len(percents) + [math.inf] * len(percents))
    bounds = F.when(F.col("n_values") >= 2 * accuracy, F.col("edges")).otherwise(
        infinite_bounds
    )
    return stats.select(
        *by,
        F.lit(list(percents)).alias("percent"),
        F.slice(bounds, 1, len(percents)).alias("low"),
        F.slice(bounds, len(percents) + 1, len(percents)).alias("high"),
    )
