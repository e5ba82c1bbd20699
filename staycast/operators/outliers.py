"""Outlier detection and clipping, with bounds set by a multiple of the interquantile range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import clip
from staycast.operators.quantiles import approx_quantiles, exact_quantiles
from staycast.operators.rows import join_group_stats

# The default bounds are q15 - 4 * (q85 - q15) and q85 + 4 * (q85 - q15).
LOWER_PERCENTILE = 15
UPPER_PERCENTILE = 85
RANGE_MULTIPLIER = 4


def compute_outlier_bounds(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    percents: tuple[int, int] = (LOWER_PERCENTILE, UPPER_PERCENTILE),
    multiplier: float = RANGE_MULTIPLIER,
    exact: bool = True,
) -> DataFrame:
    """Compute both quantiles (named like ``q15``), ``lower_bound`` and ``upper_bound`` for each group."""
    quantiles = (exact_quantiles if exact else approx_quantiles)(
        df, value_col, percents, by
    )
    low, high = (
        F.max(F.when(F.col("percent") == percent, F.col("quantile")))
        for percent in percents
    )
    return quantiles.groupBy(*by).agg(
        low.alias(f"q{percents[0]}"),
        high.alias(f"q{percents[1]}"),
        (low - multiplier * (high - low)).alias("lower_bound"),
        (high + multiplier * (high - low)).alias("upper_bound"),
    )


def clip_outliers(
    df: DataFrame, bounds: DataFrame, value_col: str, output_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``output_col``, the value clipped to its group's bounds. The bounds may be fitted on other data."""
    bound_cols = ("lower_bound", "upper_bound")
    clipped = clip(F.col(value_col), *map(F.col, bound_cols))
    return (
        join_group_stats(df, bounds.select(*by, *bound_cols), by)
        .withColumn(output_col, clipped)
        .drop(*bound_cols)
    )


def build_outlier_report(
    df: DataFrame, bounds: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's bounds with ``n_values`` and the counts of values strictly below and above them."""
    return (
        join_group_stats(
            df.select(*by, value_col).where(F.col(value_col).isNotNull()), bounds, by
        )
        .groupBy(*by)
        .agg(
            *[F.max(name).alias(name) for name in bounds.drop(*by).columns],
            F.count("*").alias("n_values"),
            F.count_if(F.col(value_col) < F.col("lower_bound")).alias("n_below"),
            F.count_if(F.col(value_col) > F.col("upper_bound")).alias("n_above"),
        )
    )
