"""Booking pace: cumulative revenue by lead time, and revenue projections for weeks that are still on sale."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.numbers import sum_or_zero
from staycast.operators.stays import (
    DAYS_PER_WEEK,
    broadcast_calendar,
    explode_calendar_days,
    build_stay_ranges,
)


def compute_booking_pace(
    bookings: DataFrame, calendar: DataFrame, as_of: date, horizon: int = 52
) -> DataFrame:
    """Compute cumulative booked revenue and its share per country, arrival week and ``weeks_ahead`` up to ``horizon``.

    A stay's full revenue is attributed to every week that contains its arrival date. Stays without a booking date
    count only toward ``total_revenue``, and ``booked_revenue`` is null for cutoff dates after ``as_of``. A week
    ``is_open`` until its last day has passed. Open weeks have a null ``share``, and their ``projected_revenue``
    assumes the prior year's pace.

    Stays are pre-aggregated by lead time in whole weeks, which avoids exploding each stay into one row per cutoff.
    """
    stays = build_stay_ranges(bookings).where(
        F.col("departure_date") > F.col("arrival_date")
    )
    lead_days = F.datediff("week_start", "booking_date")
    lead_weeks = F.when(
        lead_days > 0, F.least(F.floor((lead_days - 1) / DAYS_PER_WEEK), F.lit(horizon))
    ).otherwise(-1)
    week_cols = ["country", "year", "week", "week_start"]
    weekly_revenue = (
        stays.join(
            broadcast_calendar(explode_calendar_days(calendar)),
            F.col("arrival_date") == F.col("night"),
        )
        .groupBy(*week_cols, lead_weeks.alias("lead"))
        .agg(sum_or_zero("gbv").alias("revenue"))
        .groupBy(*week_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("lead", "revenue"))).alias("leads"),
            F.sum("revenue").alias("total"),
        )
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    )
    booked = F.filter("leads", lambda entry: entry["lead"] >= F.col("weeks_ahead"))
    cutoff_reached = (
        F.date_sub("week_start", DAYS_PER_WEEK * F.col("weeks_ahead")) <= as_of
    )
    prior_year_window = (
        Window.partitionBy("country", "week", "weeks_ahead")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        weekly_revenue.select(
            *("country", "year", "week", "weeks_ahead"),
            (F.date_add("week_start", DAYS_PER_WEEK - 1) >= as_of).alias("is_open"),
            F.when(
                cutoff_reached,
                F.aggregate(booked["revenue"], F.lit(0.0), lambda acc, x: acc + x),
            ).alias("booked_revenue"),
            F.col("total").alias("total_revenue"),
        )
        .withColumn(
            "share",
            F.when(~F.col("is_open"), F.try_divide("booked_revenue", "total_revenue")),
        )
        .withColumn("prior_share", F.max("share").over(prior_year_window))
        .withColumn(
            "projected_revenue",
            F.when(F.col("is_open"), F.try_divide("booked_revenue", "prior_share")),
        )
    )
