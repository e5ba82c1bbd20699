"""Generic DataFrame helpers for filtering, reshaping and validation."""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN, extract_country, is_in_countries
from staycast.sources.scratch import materialize


def conform(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    casts: Mapping[str, str] | None = None,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Rename, then cast, then keep or drop columns. Values that cannot be cast become null."""
    conformed = df.withColumnsRenamed(dict(rename or {}))
    conformed = conformed.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in (casts or {}).items()}
    )
    return conformed.select(*(keep or conformed.columns)).drop(*drop)


def filter_countries(
    df: DataFrame, include: Collection[str] | None = None, exclude: Collection[str] = ()
) -> DataFrame:
    """Keep rows whose property code belongs to a country in ``include`` (any, if None) and not in ``exclude``."""
    if include is not None:
        df = df.where(is_in_countries(F.col(CODE_COLUMN), include))
    if exclude:
        df = df.where(
            F.col(CODE_COLUMN).isNull() | ~extract_country().isin(list(exclude))
        )
    return df


def drill_down(
    df: DataFrame,
    code: str | None = None,
    week: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Filter by any combination of property code, week number and condition."""
    if code is not None:
        df = df.where(F.col(CODE_COLUMN) == code)
    if week is not None:
        df = df.where(F.col("week") == week)
    return df if where is None else df.where(where)


def fill_with_sentinels(
    df: DataFrame, sentinels: Mapping[str, float] | float
) -> DataFrame:
    """Replace nulls and NaN with sentinel values: one per named column, or one for all numeric columns."""
    return df.fillna(dict(sentinels) if isinstance(sentinels, Mapping) else sentinels)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], keep: bool = True
) -> DataFrame:
    """Semi join with ``keys_df``, or anti join if ``keep=False``. Never duplicates rows."""
    return df.join(
        keys_df.select(*on).distinct(), list(on), "left_semi" if keep else "left_anti"
    )


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` on a duplicate key, which would fan out rows in downstream joins."""
    duplicate = df.groupBy(*key_cols).count().where(F.col("count") > 1).first()
    if duplicate:
        key_description = ", ".join(f"{name} {duplicate[name]!r}" for name in key_cols)
        raise ValueError(f"{key_description} occurs {duplicate['count']} times")


def join_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join ``stats``, which has one row per group, onto ``df``. Unmatched rows get nulls.

    This replaces a window over the whole group, which would shuffle a large group to a single task.
    The join is null-safe, and an empty ``by`` treats all rows as one group.
    """
    if not by:
        global_stats = stats.first()
        return df.withColumns(
            {
                field.name: F.lit(global_stats and global_stats[field.name]).cast(
                    field.dataType
                )
                for field in stats.schema
            }
        )
    materialized_stats = materialize(stats)
    join_conditions = [df[name].eqNullSafe(materialized_stats[name]) for name in by]
    return df.join(materialized_stats, join_conditions, "left").drop(
        *[materialized_stats[name] for name in by]
    )


def repartition_by_key(
    df: DataFrame, key: Column | str, rows_per_task: int | None = None
) -> DataFrame:
    """Repartition by a unique key into at least one partition per core, ahead of an expensive per-row step.

    Spark would otherwise coalesce the partitions based on their small size in bytes. If ``rows_per_task`` is set,
    the rows are counted first and the number of partitions is raised as needed to meet that target.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    if rows_per_task:
        num_partitions = max(num_partitions, math.ceil(df.count() / rows_per_task))
    return df.repartition(num_partitions, key)


def unpivot_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot numeric columns to one row per non-null value, with columns ``by``, ``variable_col`` and ``value``."""
    numeric_df = df.select(
        *by, *[F.col(name).cast("double").alias(name) for name in columns]
    )
    return numeric_df.unpivot(list(by), list(columns), variable_col, "value").where(
        F.col("value").isNotNull()
    )
