"""Data quality checks that reconcile weekly metrics with the raw exports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN, is_valid_code
from staycast.functions.dates import to_epoch_day, count_days_inclusive, epoch_day_range
from staycast.functions.numbers import null_to_zero, sum_or_zero
from staycast.operators import stays
from staycast.operators.day_masks import split_into_blocks
from staycast.operators.rows import drill_down
from staycast.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers have a standard error below 1 percent.
_SKETCH_LOG_SIZE = 14

# Longer blocks mean fewer rows to pre-filter, but more nights to explode for each overbooked block.
_SCREENED_DAYS = 21


def find_most_booked_code(bookings: DataFrame) -> str | None:
    """Return the property code with the most booking rows, breaking ties by ascending code point order."""
    counts = bookings.where(F.col(CODE_COLUMN).isNotNull()).groupBy(CODE_COLUMN).count()
    top_row = counts.orderBy(F.desc("count"), CODE_COLUMN).first()
    return top_row[CODE_COLUMN] if top_row else None


def get_week_booking_contributions(
    bookings: DataFrame, calendar: DataFrame, code: str | None, week: int
) -> DataFrame:
    """Return each booking's nights and revenue for the given property and week number, in every year."""
    nights = stays.explode_booking_nights(drill_down(bookings, code=code))
    return (
        drill_down(stays.assign_weeks(nights, calendar), week=week)
        .groupBy(*stays.WEEK_KEY, "booking_id")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.count("*").alias("days_booked"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def reconcile_revenue(bookings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reconcile confirmed booking value per country: weekly = confirmed - rejected - outside + overlap.

    The right side is computed per night and the left from stays split by week, so the two sides check
    each other independently. Only per-country sums are shuffled.
    """
    weeks_per_day = (
        stays.explode_calendar_days(calendar)
        .groupBy(to_epoch_day("night").alias("day"))
        .count()
    )
    days = F.when(
        F.col(CODE_COLUMN).isNotNull(),
        epoch_day_range(F.col("arrival_date"), F.col("last_night")),
    )
    is_stay = F.col("day").isNotNull()
    n_weeks = null_to_zero("count")
    nightly_revenue = F.col("nightly_revenue")
    nightly_df = (
        stays.add_night_range(stays.filter_confirmed_bookings(bookings))
        .select("*", F.posexplode_outer(days).alias("position", "day"))
        .join(stays.broadcast_calendar(weeks_per_day), "day", "left")
        .select(
            "country",
            F.when(null_to_zero("position") == 0, F.col("gbv")).alias("confirmed_gbv"),
            F.when(~is_stay, F.col("gbv")).alias("rejected_gbv"),
            F.when(is_stay & (n_weeks == 0), nightly_revenue).alias("outside_revenue"),
            F.when(n_weeks > 1, nightly_revenue * (n_weeks - 1)).alias(
                "overlap_revenue"
            ),
        )
    )
    weekly_df = stays.split_stays_by_week(bookings, calendar).select(
        "country", F.col("revenue").alias("weekly_revenue")
    )
    combined_df = _union_all([nightly_df, weekly_df])
    return combined_df.groupBy("country").agg(
        *[sum_or_zero(name).alias(name) for name in combined_df.drop("country").columns]
    )


def ledger_totals_check(
    properties: DataFrame, bookings: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compare ledger totals with revenue from booked nights, per property and calendar year."""
    aggs = []
    for year in years:
        start = F.greatest("arrival_date", F.to_date(F.lit(f"{year}-01-01")))
        end = F.least("last_night", F.to_date(F.lit(f"{year}-12-31")))
        nights = F.when(
            (F.col("arrival_date") <= F.col("last_night")) & (start <= end),
            count_days_inclusive(start, end),
        )
        aggs += [
            F.sum(nights).alias(f"nights{year}"),
            F.sum(nights * F.col("nightly_revenue")).alias(f"revenue{year}"),
        ]
    yearly_structs = [
        F.struct(
            F.lit(year).alias("year"),
            F.col(f"total{year}").alias("ledger_total"),
            null_to_zero(f"nights{year}").alias("n_nights"),
            null_to_zero(f"revenue{year}").alias("booked_revenue"),
        )
        for year in years
    ]
    return (
        properties.join(
            stays.build_stay_ranges(bookings).groupBy(CODE_COLUMN).agg(*aggs),
            CODE_COLUMN,
            "left",
        )
        .select(CODE_COLUMN, F.inline(F.array(*yearly_structs)))
        .withColumn("ratio", F.try_divide("booked_revenue", "ledger_total"))
    )


def overbooked_nights(bookings: DataFrame) -> DataFrame:
    """Find property nights booked more than once, by different bookings (``overlap``) or duplicates (``repeat``).

    Nights are exploded only for the few date blocks where a property has more booked nights than distinct dates.
    """
    block_key = [CODE_COLUMN, "block"]
    stay_blocks = split_into_blocks(
        stays.build_stay_ranges(bookings), "arrival_date", "last_night", _SCREENED_DAYS
    )
    excess_nights = F.sum(F.bit_count("mask")) - F.bit_count(F.bit_or("mask"))
    overbooked_blocks = (
        stay_blocks.groupBy(*block_key)
        .agg(excess_nights.alias("surplus"))
        .where(F.col("surplus") > 0)
    )
    nights = (
        stay_blocks.join(materialize(overbooked_blocks), block_key, "left_semi")
        .withColumn(
            "day",
            F.explode(epoch_day_range(F.col("arrival_date"), F.col("last_night"))),
        )
        .withColumn("night", F.date_from_unix_date("day"))
    )
    n_bookings = F.count_distinct("booking_id")
    return (
        nights.groupBy(CODE_COLUMN, "night")
        .agg(
            F.count("*").alias("n_rows"),
            n_bookings.alias("n_bookings"),
            F.min("booking_id").alias("first_booking_id"),
            F.max("booking_id").alias("last_booking_id"),
            F.when(n_bookings > 1, "overlap").otherwise("repeat").alias("cause"),
            sum_or_zero("nightly_revenue").alias("revenue"),
        )
        .where(F.col("n_rows") > 1)
    )


def estimate_booking_volume(stay_weeks: DataFrame) -> DataFrame:
    """Return exact days booked and approximate distinct property and booking counts by week, year and country.

    HyperLogLog sketches are built once at the weekly grain, then merged for the coarser grains.
    """
    weekly_df = stay_weeks.groupBy("country", "year", "week").agg(
        F.sum("days_booked").alias("days_booked"),
        F.hll_sketch_agg(F.xxhash64(CODE_COLUMN), _SKETCH_LOG_SIZE).alias("properties"),
        F.hll_sketch_agg("booking_id", _SKETCH_LOG_SIZE).alias("n_bookings"),
    )
    grain = F.col("grain")
    return (
        weekly_df.withColumn("grain", F.explode(F.lit(["week", "year", "country"])))
        .groupBy(
            "grain",
            "country",
            F.when(grain != "country", F.col("year")).alias("year"),
            F.when(grain == "week", F.col("week")).alias("week"),
        )
        .agg(
            F.sum("days_booked").alias("days_booked"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("properties", "n_bookings")
            ],
        )
    )


def audit_keys(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    properties: DataFrame,
) -> DataFrame:
    """Report per-table counts for null, malformed, unknown and most frequent codes, and for duplicate keys."""
    rows_per_code = (
        _union_all(
            [
                df.select(F.lit(name).alias("table_name"), CODE_COLUMN)
                for name, df in tables.items()
            ]
        )
        .groupBy("table_name", CODE_COLUMN)
        .agg(F.count("*").alias("rows"))
        .join(
            properties.select(CODE_COLUMN, F.lit(True).alias("known")),
            CODE_COLUMN,
            "left",
        )
    )
    distinct_keys = [
        df.select(*keys[name])
        .distinct()
        .select(F.lit(name).alias("table_name"), F.lit(1).alias("keys"))
        for name, df in tables.items()
    ]
    # Add one row per table name so empty tables are also reported.
    table_names = properties.sparkSession.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    code, n_rows = F.col(CODE_COLUMN), F.col("rows")
    return (
        _union_all([rows_per_code, *distinct_keys, table_names])
        .groupBy("table_name")
        .agg(
            sum_or_zero(n_rows).alias("n_rows"),
            sum_or_zero(F.when(code.isNull(), n_rows)).alias("null_code_rows"),
            sum_or_zero(F.when(~is_valid_code(code), n_rows)).alias(
                "malformed_code_rows"
            ),
            F.count(code).alias("distinct_codes"),
            F.count_if(code.isNotNull() & F.col("known").isNull()).alias(
                "unknown_codes"
            ),
            null_to_zero(F.max(F.when(code.isNotNull(), n_rows))).alias(
                "top_code_rows"
            ),
            (sum_or_zero(n_rows) - sum_or_zero("keys")).alias("surplus_rows"),
        )
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
