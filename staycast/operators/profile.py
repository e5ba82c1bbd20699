"""Per-group descriptive statistics for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.quantiles import exact_quantiles
from staycast.operators.rows import join_group_stats, unpivot_values
from staycast.sources.figures import create_dataframe

REPORTED_PERCENTILES = (0, 10, 25, 50, 75, 100)


def count_rows_and_keys(
    df: DataFrame,
    by: Sequence[str],
    conditions: Mapping[str, Column],
    key: str | None = None,
) -> DataFrame:
    """Count rows (``n_rows``), rows matching each condition and, optionally, distinct keys (``n_keys``) per group."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    if key:
        counts.append(F.count_distinct(key).alias("n_keys"))
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), *counts)


def profile_nulls(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the null count and null rate for each group and column that contains nulls."""
    null_counts = F.array(*[F.count("*") - F.count(name) for name in df.columns])
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_rows"), null_counts.alias("null_counts"))
        .select(
            *by, "n_rows", F.posexplode("null_counts").alias("position", "null_count")
        )
        .where(F.col("null_count") > 0)
        .select(
            *by,
            F.get(F.lit(df.columns), "position").alias("column_name"),
            "null_count",
            (F.col("null_count") / F.col("n_rows")).alias("null_share"),
        )
    )


def compute_summary_stats(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the count, min, max, mean, exact median, sample standard deviation and mean +/- std per group."""
    medians = exact_quantiles(df, value_col, [50], by).select(
        *by, F.col("quantile").alias("median")
    )
    mean = F.avg(value_col)
    std = F.stddev_samp(value_col)
    return (
        df.select(*by, value_col)
        .unionByName(medians, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.count(value_col).alias("n_values"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            mean.alias("mean"),
            F.max("median").alias("median"),
            std.alias("std"),
            (mean - std).alias("lower_band"),
            (mean + std).alias("upper_band"),
        )
    )


def compute_quantile_table(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    percents: Sequence[int] = REPORTED_PERCENTILES,
) -> DataFrame:
    """Compute each column's exact quantile per group and percent. ``n_values`` is the largest non-null count."""
    quantiles = exact_quantiles(
        unpivot_values(df, columns, by, "measure"), "value", percents, [*by, "measure"]
    )
    return quantiles.groupBy(*by, "percent").agg(
        F.max("n_values").alias("n_values"),
        *[
            F.max(F.when(F.col("measure") == name, F.col("quantile"))).alias(name)
            for name in columns
        ],
    )


def compute_histogram(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int | Column,
    by: Sequence[str],
    label: str = "measure",
) -> DataFrame:
    """Count values in equal-width bins between the min and max of each group and column.

    The last bin includes its upper edge, a constant column falls entirely in bin 0, and empty bins are omitted.
    """
    group_cols = [*by, label]
    unpivoted = unpivot_values(df, columns, by, label)
    ranges = unpivoted.groupBy(*group_cols).agg(
        F.min("value").alias("range_low"), F.max("value").alias("range_high")
    )
    low = F.col("range_low")
    range_width = F.col("range_high") - F.col("range_low")
    raw_index = F.when(
        range_width > 0, F.floor(num_bins * (F.col("value") - low) / range_width)
    )
    bin_index = F.least(F.greatest(raw_index, F.lit(0)), F.lit(num_bins - 1)).cast(
        "int"
    )
    return (
        join_group_stats(unpivoted, ranges, group_cols)
        .groupBy(*group_cols, bin_index.alias("bin"), "range_low", "range_high")
        .agg(F.count("*").alias("n_values"))
        .withColumn("bin_low", low + F.col("bin") * range_width / num_bins)
    )


def compute_distributions(
    df: DataFrame, bins_by_column: Mapping[str, int]
) -> DataFrame:
    """Run ``compute_histogram`` with a separate number of bins for each column, and include empty bins.

    Every row also has its measure's mean (``mean_value``) and population standard deviation (``std_value``).
    These and the range are null for a column with no non-null values.
    """
    columns = list(bins_by_column)
    num_bins = F.create_map(
        *[F.lit(item) for entry in bins_by_column.items() for item in entry]
    )[F.col("measure")]
    counts = compute_histogram(df, columns, num_bins, []).select(
        "measure", "bin", "n_values"
    )
    agg_funcs = {
        "mean_value": F.avg,
        "std_value": F.stddev_pop,
        "range_low": F.min,
        "range_high": F.max,
    }
    stats = (
        unpivot_values(df, columns, [], "measure")
        .groupBy("measure")
        .agg(*[agg_func("value").alias(name) for name, agg_func in agg_funcs.items()])
    )
    all_bins = [
        (name, bin_index)
        for name, count in bins_by_column.items()
        for bin_index in range(count)
    ]
    return (
        create_dataframe(df.sparkSession, all_bins, "measure string, bin int")
        .join(counts, ["measure", "bin"], "left")
        .fillna({"n_values": 0})
        .join(stats, "measure", "left")
    )


def compute_pairwise_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute population moments per group and pair of column indices ``a >= b``, over rows where both are non-null.

    Returns ``n_pairs``, ``mean_a``, ``covariance``, ``variance_a`` and ``variance_b``. Pairs are exploded
    into rows rather than columns, which keeps the aggregation narrow enough for whole-stage codegen
    regardless of the number of columns. A constant column has a variance of exactly 0.
    """
    pairs = (
        df.select(
            *by,
            F.array(*[F.col(name).cast("double") for name in columns]).alias("values"),
        )
        .select(*by, "values", F.posexplode("values").alias("a", "x"))
        .select(
            *by,
            "a",
            "x",
            F.posexplode(F.slice("values", 1, F.col("a") + 1)).alias("b", "y"),
        )
    )
    both_non_null = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(both_non_null, F.col("x"))
    y = F.when(both_non_null, F.col("y"))
    return pairs.groupBy(*by, "a", "b").agg(
        F.count(x).alias("n_pairs"),
        F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x)).alias("mean_a"),
        F.covar_pop("x", "y").alias("covariance"),
        _variance(x).alias("variance_a"),
        _variance(y).alias("variance_b"),
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns; null if either column is constant."""
    column_names = F.lit(list(columns))
    name_a = F.get(column_names, "a")
    name_b = F.get(column_names, "b")
    symmetric_pairs = F.array(
        F.struct(name_a.alias("column_a"), name_b.alias("column_b")),
        F.struct(name_b.alias("column_a"), name_a.alias("column_b")),
    )
    correlation = F.try_divide(
        "covariance", F.sqrt(F.col("variance_a") * F.col("variance_b"))
    )
    return compute_pairwise_moments(df, columns, by).select(
        *by,
        F.inline(F.array_distinct(symmetric_pairs)),
        "n_pairs",
        correlation.alias("correlation"),
    )


def _variance(column: Column) -> Column:
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.var_pop(column))
