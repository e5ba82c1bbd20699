"""The property-by-week panel: availability lines joined with weekly metrics and property attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN, extract_country
from staycast.functions.numbers import null_to_zero
from staycast.operators.stays import WEEK_KEY
from staycast.operators.week_masks import build_week_masks, add_week_status

METRIC_COLUMNS = ("revenue", "days_booked", "occupancy")
ROW_KEY = ("country", *WEEK_KEY, "line_id")

# Weeks are shuffled in blocks ("seasons") of 2**4. Larger blocks would barely improve compression, and would
# concentrate a hot key such as a holiday park in fewer tasks.
_SEASON_BITS = 4


def join_availability(
    weekly: DataFrame, availability: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Return one row per availability line and one per booked week without a line, filling null metrics with 0.

    This is a full outer join. If the lines are ``bucketed`` by the week key, it scans them once and shuffles
    only the booked weeks. Otherwise it runs as a left join unioned with the unmatched weeks, because adaptive
    query execution can split a skewed key across tasks in a left join but not in a full outer join.
    """
    booked_weeks = weekly.select(*WEEK_KEY, *METRIC_COLUMNS)
    if bucketed:
        joined = availability.join(booked_weeks, list(WEEK_KEY), "full")
    else:
        joined = _join_by_season(availability, booked_weeks, "left")
        joined = joined.unionByName(
            _find_unlisted_weeks(booked_weeks, availability), allowMissingColumns=True
        )
    return joined.select(
        extract_country().alias("country"),
        *WEEK_KEY,
        "line_id",
        *[null_to_zero(name).alias(name) for name in ("availability", *METRIC_COLUMNS)],
    )


def join_attributes(
    df: DataFrame, properties: DataFrame, how: str = "left"
) -> DataFrame:
    """Join property attributes by code, using only properties whose ``country`` matches their code's country."""
    return df.join(
        properties.where(F.col("country") == extract_country()).drop("country"),
        CODE_COLUMN,
        how,
    )


def build_weekly_panel(
    weekly: DataFrame,
    availability: DataFrame,
    properties: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Build the panel of all listed or booked weeks.

    Open but unbooked weeks have zero revenue, and unknown properties have null attributes.
    """
    return _move_key_columns_first(
        join_attributes(join_availability(weekly, availability, bucketed), properties)
    )


def build_booked_weeks_panel(
    weekly: DataFrame,
    availability: DataFrame,
    properties: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Build the panel of booked weeks for known properties, repeated per availability line. Nulls are not filled."""
    if bucketed:
        return _move_key_columns_first(
            join_attributes(
                weekly.join(availability, list(WEEK_KEY), "left"), properties, "inner"
            )
        )
    listed = _join_by_season(availability, weekly, "inner")
    # Add unlisted weeks separately: a left join from ``weekly`` could not split a skewed week's lines across tasks.
    unlisted = _find_unlisted_weeks(weekly, availability)
    return _move_key_columns_first(
        join_attributes(
            listed.unionByName(unlisted, allowMissingColumns=True), properties, "inner"
        )
    )


def listed_weeks(availability: DataFrame) -> DataFrame:
    """Return the line count, distinct week count, closed line count and mean availability per property."""
    yearly_masks = build_week_masks(
        availability,
        F.count("*").alias("lines"),
        F.count_if(F.col("availability") == 0).alias("closed_lines"),
        F.count("availability").alias("lines_with_value"),
        F.sum("availability").alias("total"),
    )
    return yearly_masks.groupBy(CODE_COLUMN).agg(
        F.sum("lines").alias("listed_weeks"),
        F.sum(F.bit_count("listed")).alias("distinct_weeks"),
        F.sum("closed_lines").alias("closed_lines"),
        F.try_divide(F.sum("total"), F.sum("lines_with_value")).alias(
            "mean_availability"
        ),
    )


def _join_by_season(availability: DataFrame, weekly: DataFrame, how: str) -> DataFrame:
    """Left or inner join on the week key, shuffling a property's adjacent weeks to the same partition.

    This keeps adjacent lines together, so they compress as runs in this shuffle, in later shuffles and in files.
    Weeks are matched with a range predicate because Spark partitions by every column in an equality condition.
    """
    right_code, right_year, right_week = right_keys = [
        f"_other_{name}" for name in WEEK_KEY
    ]
    left_season, right_season = (
        F.shiftright(name, _SEASON_BITS) for name in ("week", right_week)
    )
    same_season = (
        (F.col(CODE_COLUMN) == F.col(right_code))
        & (F.col("year") == F.col(right_year))
        & (left_season == right_season)
    )
    same_week = same_season & F.col("week").between(
        F.col(right_week), F.col(right_week)
    )
    joined = availability.join(
        weekly.withColumnsRenamed(dict(zip(WEEK_KEY, right_keys))), same_week, how
    )
    return joined.select(*WEEK_KEY, *joined.drop(*WEEK_KEY, *right_keys).columns)


def _find_unlisted_weeks(weekly: DataFrame, availability: DataFrame) -> DataFrame:
    return (
        add_week_status(weekly, build_week_masks(availability))
        .where(~F.col("listed"))
        .select(*weekly.columns)
    )


def _move_key_columns_first(panel: DataFrame) -> DataFrame:
    leading_cols = (*ROW_KEY, "availability", *METRIC_COLUMNS)
    return panel.select(*leading_cols, *panel.drop(*leading_cols).columns)
