"""Baseline forecasts that require no training. A model must outperform these to justify its cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.codes import CODE_COLUMN
from staycast.functions.numbers import null_to_zero
from staycast.operators.rows import join_group_stats
from staycast.sources.scratch import materialize

PEER_GROUP = ("country", "accommodation_type", "week")


def predict_seasonal_baseline(weeks: DataFrame, forecast_year: int = 2019) -> DataFrame:
    """Predict each week as its peer group's mean before ``forecast_year``, or 0 if the group has no history."""
    peer_stats = (
        weeks.where(F.col("year") < forecast_year)
        .groupBy(*PEER_GROUP)
        .agg(
            F.count("*").alias("n_peers"),
            F.avg("revenue").alias("predicted_revenue"),
            F.avg("occupancy").alias("predicted_occupancy"),
        )
    )
    stat_columns = peer_stats.drop(*PEER_GROUP).columns
    return join_group_stats(weeks, peer_stats, PEER_GROUP).withColumns(
        {name: null_to_zero(name) for name in stat_columns}
    )


def predict_list_price_baseline(
    properties: DataFrame, nights_per_week: float = 2
) -> DataFrame:
    """Predict each priced property's annual revenue as ``nights_per_week`` * list price * available weeks."""
    priced = properties.where(F.col("price").isNotNull())
    return priced.withColumn(
        "predicted", nights_per_week * F.col("price") * F.col("weeks_in_2019")
    )


def fit_seasonal_index(weeks: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit occupancy as a per-property level times a seasonal index per country and week number.

    Unlike a plain weekly mean, the index is not biased by which properties are open in a given week.
    Levels and indexes are fitted alternately, and each country's indexes are normalized to a mean of 1.
    """
    weekly_totals = materialize(
        weeks.groupBy("country", "week")
        .agg(F.count("*").alias("n_rows"), F.sum("occupancy").alias("occupancy"))
        .withColumn(
            "slot",
            F.row_number().over(Window.partitionBy("country").orderBy("week")) - 1,
        )
    )
    property_stats = materialize(_aggregate_open_weeks(weeks, weekly_totals))
    indexes = weekly_totals.withColumn("index", F.lit(1.0))
    for _ in range(iterations):
        indexes = _update_seasonal_indexes(property_stats, weekly_totals, indexes)
    return indexes.select(
        "country",
        "week",
        "n_rows",
        (F.col("occupancy") / F.col("n_rows")).alias("mean_occupancy"),
        F.try_divide("index", F.avg("index").over(Window.partitionBy("country"))).alias(
            "seasonal_index"
        ),
    )


def _aggregate_open_weeks(weeks: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """Return each property's total occupancy and an ``open_weeks`` array of row counts per week number."""
    return (
        weeks.join(weekly_totals.select("country", "week", "slot"), ["country", "week"])
        .groupBy("country", CODE_COLUMN, "slot")
        .agg(F.count("*").alias("n_rows"), F.sum("occupancy").alias("occupancy"))
        .groupBy("country", CODE_COLUMN)
        .agg(
            F.collect_list(F.struct("slot", "n_rows")).alias("open_weeks"),
            F.sum("occupancy").alias("occupancy"),
        )
        .drop(CODE_COLUMN)
    )


def _update_seasonal_indexes(
    property_stats: DataFrame, weekly_totals: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Run one iteration in a single scan of ``property_stats``, computing levels per row to avoid a shuffle."""
    sorted_by_slot = F.sort_array(F.collect_list(F.struct("slot", "index")))
    curves = indexes.groupBy("country").agg(sorted_by_slot["index"].alias("curve"))
    index_sum = F.expr(
        "aggregate(open_weeks, 0D, (total, week) -> total + week.n_rows * curve[week.slot])"
    )
    weighted_levels = (
        join_group_stats(property_stats, curves, ["country"])
        .select(
            "country",
            "open_weeks",
            null_to_zero(F.try_divide("occupancy", index_sum)).alias("level"),
        )
        .select("country", "level", F.inline("open_weeks"))
        .selectExpr("country", "slot", "n_rows * level AS levels")
    )
    return (
        weighted_levels.unionByName(weekly_totals, allowMissingColumns=True)
        .groupBy("country", "slot")
        .agg(
            *[F.max(name).alias(name) for name in ("week", "n_rows", "occupancy")],
            F.sum("levels").alias("levels")
        )
        .withColumn("index", null_to_zero(F.try_divide("occupancy", "levels")))
    )
