"""Train/test splits and cross-validation folds. All splits depend only on keys and seeds, not on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.numbers import uniform
from staycast.operators.ordering import add_row_numbers
from staycast.operators.rows import join_group_stats

# Default seeds for the property-level train/test split, the validation split and fold assignment.
TRAIN_TEST_SEED = 20
VALIDATION_SEED = 42
FOLD_SEED = 2019

_SHUFFLE_BUCKETS = 4096


def train_test_label(
    key: str = CODE_COLUMN, train_share: float = 0.8, seed: int = TRAIN_TEST_SEED
) -> Column:
    """Return a ``train`` or ``test`` label that is the same for all rows with the same key."""
    return F.when(uniform(seed, key) < train_share, "train").otherwise("test")


def assign_group_split(
    df: DataFrame,
    key: str = CODE_COLUMN,
    train_share: float = 0.8,
    seed: int = TRAIN_TEST_SEED,
) -> DataFrame:
    """Add the train/test label ``side`` by key, so models are tested on unseen properties. Requires no shuffle."""
    return df.withColumn("side", train_test_label(key, train_share, seed))


def assign_validation_split(
    df: DataFrame, row_key: str, share: float = 0.2, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add a ``validation`` flag, true for each row with probability ``share``. Requires no shuffle."""
    return df.withColumn("validation", uniform(seed, row_key) < share)


def assign_random_folds(
    df: DataFrame, row_key: str, num_folds: int, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a 1-based ``fold``, sampled independently per row. Requires no shuffle; fold sizes are only roughly equal."""
    return df.withColumn(
        "fold", (F.floor(uniform(seed, row_key) * num_folds) + 1).cast("int")
    )


def assign_equal_folds(
    df: DataFrame,
    row_key: str,
    num_folds: int,
    by: Sequence[str],
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Assign each group's rows to folds round-robin, in random order.

    Adds ``group_size`` and ``fold``. Any remainder goes to the first folds.
    """
    random_value = uniform(seed, row_key)
    numbered = add_row_numbers(
        df, by, [random_value, row_key], part=F.floor(random_value * _SHUFFLE_BUCKETS)
    )
    return numbered.withColumn(
        "fold", ((F.col("position") - 1) % num_folds + 1).cast("int")
    ).drop("position")


def assign_tail_holdout(
    df: DataFrame,
    holdout_size: int,
    order_by: Sequence[str],
    by: Sequence[str],
    group_size_divisor: int = 5,
) -> DataFrame:
    """Add a ``holdout`` flag, true for the last ``holdout_size`` rows of each group.

    For small groups, the holdout size is capped at the group size divided by ``group_size_divisor``.
    Only each group's cutoff (its first holdout key) is computed; all rows are then compared with it.
    """
    keys_df = df.select(*by, F.struct(*order_by).alias("_key"))
    within_cap = F.col("position") * group_size_divisor <= F.col("group_size")
    cutoffs = (
        _select_last_keys(keys_df, holdout_size, by)
        .where(within_cap)
        .groupBy(*by)
        .agg(F.min("_key").alias("_cut"))
    )
    is_holdout = (F.struct(*order_by) >= F.col("_cut")).eqNullSafe(True)
    return (
        join_group_stats(df, cutoffs, by).withColumn("holdout", is_holdout).drop("_cut")
    )


def audit_split(df: DataFrame, by: Sequence[str], key: str = CODE_COLUMN) -> DataFrame:
    """Count rows and distinct keys per group and ``side``, and the keys that leak between train and test."""
    counts_by_key = df.groupBy(*by, key).agg(
        *[
            F.count_if(F.col("side") == split).alias(split)
            for split in ("train", "test")
        ]
    )
    in_train = F.col("train") > 0
    in_test = F.col("test") > 0
    return counts_by_key.groupBy(*by).agg(
        F.sum(F.col("train") + F.col("test")).alias("n_rows"),
        F.count("*").alias("properties"),
        F.sum("train").alias("train_rows"),
        F.sum("test").alias("test_rows"),
        F.count_if(in_train).alias("train_properties"),
        F.count_if(in_test).alias("test_properties"),
        F.count_if(in_train & in_test).alias("shared_properties"),
    )


def require_no_leakage(df: DataFrame, key: str = CODE_COLUMN) -> None:
    """Raise ``ValueError`` if a key is in both train and test, which would make test metrics overly optimistic."""
    if num_leaked_keys := audit_split(df, [], key).first().shared_properties:
        raise ValueError(
            f"{num_leaked_keys} values of {key} are in both the training and the test set"
        )


def _select_last_keys(keys_df: DataFrame, limit: int, by: Sequence[str]) -> DataFrame:
    """Return the ``limit`` largest keys per group, with their ``position`` in descending order and ``group_size``."""
    if limit > int(
        keys_df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return add_row_numbers(keys_df, by, [F.desc("_key")]).where(
            F.col("position") <= limit
        )
    # Up to that threshold, Spark applies the limit within each task before the window's shuffle.
    row_number_desc = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc("_key"))
    )
    last_keys = keys_df.withColumn("position", row_number_desc).where(
        F.col("position") <= limit
    )
    group_sizes = keys_df.groupBy(*by).agg(F.count("*").alias("group_size"))
    return (
        last_keys.unionByName(group_sizes, allowMissingColumns=True)
        .withColumn("group_size", F.max("group_size").over(Window.partitionBy(*by)))
        .where(F.col("position").isNotNull())
    )
