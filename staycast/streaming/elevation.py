"""Streaming query over elevation service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.codes import CODE_COLUMN
from staycast.operators.elevation import parse_responses
from staycast.sources.merged import MergedTable
from staycast.sources.store import Store
from staycast.streaming.feeds import Feed

CURRENT_ELEVATIONS = "current_elevations"


def current_elevations(store: Store) -> MergedTable:
    """Return the table of each accommodation code's latest valid elevation, with request and failure counts."""
    return MergedTable(
        store.spark, store.path(CURRENT_ELEVATIONS), _get_latest_elevations
    )


def start_current_elevations_stream(source: Feed, store: Store) -> StreamingQuery:
    """Upsert incoming elevations. Failed responses and late-arriving older ones never overwrite an elevation."""
    updates = _to_elevation_updates(source.read(store.spark, "elevation_responses"))
    return source.merge_into(
        store, CURRENT_ELEVATIONS, current_elevations(store), updates
    )


def _to_elevation_updates(responses: DataFrame) -> DataFrame:
    is_valid = F.col("elevation").isNotNull()
    return parse_responses(responses).select(
        CODE_COLUMN,
        F.when(is_valid, F.col("request_id")).alias("request_id"),
        "elevation",
        F.lit(1).cast("long").alias("n_requests"),
        (~is_valid).cast("long").alias("n_failed"),
    )


def _get_latest_elevations(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(CODE_COLUMN).agg(
        F.max("request_id").alias("request_id"),
        F.max_by("elevation", "request_id").alias("elevation"),
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_failed").alias("n_failed"),
    )
