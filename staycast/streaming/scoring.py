"""Streaming query that forecasts revenue for newly listed weeks using saved models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.codes import extract_country
from staycast.models.boosting import BoostedModel, BoostParams, score_by_key
from staycast.operators.panel import ROW_KEY, join_attributes
from staycast.operators.quality import FIRST_INCOMPLETE_YEAR
from staycast.plans.sweeps import model_registry
from staycast.sources.store import Store
from staycast.streaming.feeds import Feed

FORECASTS = "weekly_forecasts"


def forecast_lines(
    availability: DataFrame, properties: DataFrame, models: Mapping[str, BoostedModel]
) -> DataFrame:
    """Score rows with non-zero availability from ``FIRST_INCOMPLETE_YEAR`` onwards, in batch or streaming mode.

    Each output row has a ``predicted_revenue``, or a ``status`` explaining why it was not scored.
    """
    available_weeks = availability.where(
        (F.col("year") >= FIRST_INCOMPLETE_YEAR) & (F.col("availability") != 0)
    )
    status = (
        F.when(F.col("accommodation_type").isNull(), "unknown_property")
        .when(F.col("country").isin(list(models)), "scored")
        .otherwise("no_model")
    )
    enriched_df = join_attributes(
        available_weeks.withColumn("country", extract_country()), properties
    ).withColumn("status", status)
    scored_df = score_by_key(
        enriched_df,
        models,
        F.when(F.col("status") == "scored", F.col("country")),
        "predicted_revenue",
    )
    return scored_df.select(*ROW_KEY, "availability", "status", "predicted_revenue")


def start_forecasts_stream(
    source: Feed,
    properties: DataFrame,
    store: Store,
    params: BoostParams,
    countries: Sequence[str] | None = None,
) -> StreamingQuery:
    """Load the saved revenue models and append forecasts for incoming availability rows, partitioned by country.

    Each row is scored only once, so this fails fast: ``ModelNotFound`` is raised before any input is read if a
    trained country, or one listed in ``countries``, has no model with these parameters.
    """
    models = model_registry(store).load_countries("revenue", params, countries)
    availability = source.read(store.spark, "weekly_availability")
    return source.append_to(
        store, FORECASTS, forecast_lines(availability, properties, models)
    )
