"""Top-N selection per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 32


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def top_n_per_group_salted(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Apply ``top_n_per_group`` per salt bucket and then per group, for groups that may span every partition."""
    partial_top_n = top_n_per_group(
        df.withColumn("_part", F.spark_partition_id() % _NUM_SALT_BUCKETS),
        [*group_by, "_part"],
        order_by,
        n,
    )
    return top_n_per_group(partial_top_n.drop("_part"), group_by, order_by, n)
