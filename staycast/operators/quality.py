"""Data quality rules for panel rows, and filters that select the clean rows used for modelling."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The first year whose accounts are not finalized. Its weeks are still on sale.
FIRST_INCOMPLETE_YEAR = 2020

ALL_RULES = (
    "booked_while_closed",
    "exceeds_totals",
    "no_availability",
    "unknown_property",
)

# The booked-weeks panel contains only known properties, so a null accommodation type is not a violation there.
BOOKED_WEEK_RULES = ("booked_while_closed", "exceeds_totals", "no_availability")


def violates_rule(rule: str) -> Column:
    """Return whether a panel row violates the rule. Never null: a comparison with null is not a violation."""
    availability = F.col("availability")
    revenue = F.col("revenue")
    match rule:
        case "booked_while_closed":
            return (
                (availability == 0) & ((F.col("occupancy") > 0) | (revenue > 0))
            ).eqNullSafe(True)
        case "exceeds_totals":
            totals = F.col("total2018") + F.col("total2019")
            return (
                (F.col("year") < FIRST_INCOMPLETE_YEAR) & (revenue > totals)
            ).eqNullSafe(True)
        case "no_availability":
            return availability.isNull()
        case "unknown_property":
            return F.col("accommodation_type").isNull()
    raise ValueError(f"unknown rule {rule!r}")


def is_clean(rules: Sequence[str] = ALL_RULES) -> Column:
    """Return whether a panel row passes all the rules."""
    return reduce(and_, (~violates_rule(rule) for rule in rules))


def is_open_past_week(before_year: int = FIRST_INCOMPLETE_YEAR) -> Column:
    """Return whether a week has non-zero availability and falls before ``before_year``.

    Closed weeks carry no demand signal, and weeks in an incomplete year are still receiving bookings.
    """
    return (F.col("availability") != 0) & (F.col("year") < before_year)


def flag_corrupt(panel: DataFrame, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Add ``reasons``, an array with the names of the rules that the row violates."""
    empty_array = F.array().cast(ArrayType(StringType(), containsNull=False))
    # Unlike ``array_compact``, this supports codegen, so the panel scan can use whole-stage codegen.
    violations = [
        F.when(violates_rule(rule), F.array(F.lit(rule))).otherwise(empty_array)
        for rule in rules
    ]
    return panel.withColumn("reasons", F.concat(empty_array, *violations))


def find_corrupt_rows(panel: DataFrame, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Return one row per panel row and violated rule, with the rule name in ``reason``."""
    flagged = flag_corrupt(panel.where(~is_clean(rules)), rules)
    return flagged.withColumn("reason", F.explode("reasons")).drop("reasons")


def filter_clean_rows(panel: DataFrame, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Drop corrupt rows. Each row is validated independently, and closed weeks without bookings are kept."""
    return panel.where(is_clean(rules))


def filter_modelling_rows(
    panel: DataFrame, before_year: int = FIRST_INCOMPLETE_YEAR
) -> DataFrame:
    """Keep the clean, open weeks that fall before ``before_year``."""
    return panel.where(is_clean() & is_open_past_week(before_year))


def summarize_quality(
    panel: DataFrame, by: Sequence[str], rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Count violations per rule, and compute mean availability and occupancy for all rows and for modelling rows."""
    is_modelling_row = is_clean(rules) & is_open_past_week()
    rate_cols = ("availability", "occupancy")
    return panel.groupBy(*by).agg(
        F.count("*").alias("panel_rows"),
        *[F.count_if(violates_rule(rule)).alias(rule) for rule in rules],
        F.count_if(is_clean(rules)).alias("clean_rows"),
        F.count_if(is_modelling_row).alias("modelling_rows"),
        *[F.avg(name).alias(f"mean_{name}") for name in rate_cols],
        *[
            F.avg(F.when(is_modelling_row, F.col(name))).alias(f"modelling_mean_{name}")
            for name in rate_cols
        ],
    )
