"""Paired significance test for two sets of predictions on the same rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.numbers import is_finite

BETTER = "better"
WORSE = "worse"
UNCLEAR = "unclear"


def compare_paired_errors(
    scored: DataFrame,
    actual_col: str,
    previous_col: str,
    current_col: str,
    by: Sequence[str],
    z_threshold: float = 2.0,
) -> DataFrame:
    """Return both predictions' RMSE, the shift between them and a ``verdict`` on the current one, per group.

    The verdict is ``better`` or ``worse`` if ``mse_change`` is more than ``z_threshold`` standard errors from zero.
    A property's weekly errors are correlated, so the standard error is clustered by property: a holiday park with a
    third of all rows is one independent observation, not millions. With a single property the standard error is null
    and the verdict is ``unclear``. Only rows where the actual and both predictions are finite are included.

    Both steps use partial aggregation, so no single task receives all rows of a property or group.
    """
    actual = F.col(actual_col)
    previous = F.col(previous_col)
    current = F.col(current_col)
    property_stats = (
        scored.where(is_finite(actual) & is_finite(previous) & is_finite(current))
        .groupBy(*by, CODE_COLUMN)
        .agg(
            F.count("*").alias("weeks"),
            F.sum((previous - actual) ** 2).alias("previous_squares"),
            F.sum((current - actual) ** 2).alias("current_squares"),
            F.sum(current - previous).alias("shift"),
            F.sum(F.abs(current - previous)).alias("abs_shift"),
        )
        .withColumn("change", F.col("current_squares") - F.col("previous_squares"))
    )
    n_rows = F.sum("weeks")
    n_properties = F.count("*")
    mean = F.sum("change") / n_rows
    # Variance of ``change - mean * weeks``, expanded to avoid a separate pass for the mean.
    variance = (
        F.var_samp("change")
        - 2 * mean * F.covar_samp("change", "weeks")
        + mean**2 * F.var_samp("weeks")
    )
    standard_error = F.when(
        n_properties > 1,
        F.sqrt(n_properties * F.greatest(variance, F.lit(0.0))) / n_rows,
    )
    group_stats = property_stats.groupBy(*by).agg(
        n_properties.alias("n_properties"),
        n_rows.alias("n_rows"),
        F.sqrt(F.sum("previous_squares") / n_rows).alias("previous_rmse"),
        F.sqrt(F.sum("current_squares") / n_rows).alias("current_rmse"),
        (F.sum("shift") / n_rows).alias("mean_shift"),
        (F.sum("abs_shift") / n_rows).alias("mean_abs_shift"),
        mean.alias("mse_change"),
        standard_error.alias("standard_error"),
    )
    mse_change = F.col("mse_change")
    margin = z_threshold * F.col("standard_error")
    verdict = (
        F.when(mse_change > margin, WORSE)
        .when(mse_change < -margin, BETTER)
        .otherwise(UNCLEAR)
    )
    return group_stats.withColumn("verdict", verdict)
