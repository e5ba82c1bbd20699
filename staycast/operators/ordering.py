"""Running aggregates and row numbers within groups that are too large for one task.

A window over a whole group sorts it in a single task. These operators use a parallel prefix scan instead:
each group is split into consecutive partitions, and each partition starts from the aggregate of those before it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numbers import null_to_zero
from staycast.operators.rows import join_group_stats
from staycast.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    part: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group in ``order_by`` order, and ``group_size``.

    ``part`` optionally defines balanced partitions and must be non-decreasing in the sort order. Without it,
    rows are range-partitioned and materialized so that the sampled boundaries cannot change between the two passes.
    """
    partitioned = (
        _range_partition(df, by, order_by)
        if part is None
        else df.withColumn("_part", part)
    )
    return (
        _prefix_scan(partitioned, F.lit(1), F.sum, by, order_by)
        .withColumns(
            {
                "position": null_to_zero("_before") + F.col("_within"),
                "group_size": F.col("_overall"),
            }
        )
        .select(*df.columns, "position", "group_size")
    )


def add_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` within each group, in ``order_by`` order."""
    scanned = _prefix_scan(
        _range_partition(df, by, order_by), value, F.sum, by, order_by
    )
    return scanned.select(
        *df.columns, (null_to_zero("_before") + F.col("_within")).alias(output_col)
    )


def add_running_min(
    df: DataFrame,
    output_col: str,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    part: Column,
) -> DataFrame:
    """Add the inclusive running minimum of ``value`` per group. ``part`` must be non-decreasing in the sort order."""
    scanned = _prefix_scan(df.withColumn("_part", part), value, F.min, by, order_by)
    return scanned.select(*df.columns, F.least("_before", "_within").alias(output_col))


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_part", F.spark_partition_id()
        )
    )


def _prefix_scan(
    df: DataFrame,
    value: Column,
    agg_func: Callable[[Column | str], Column],
    by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_prefixes = (
        df.groupBy(*by, "_part")
        .agg(agg_func(value).alias("_total"))
        .select(
            *by,
            "_part",
            agg_func("_total").over(preceding_window).alias("_before"),
            agg_func("_total").over(group_window).alias("_overall"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_group_stats(df, partition_prefixes, [*by, "_part"]).withColumn(
        "_within", agg_func(value).over(running_window)
    )
