"""Streaming queries over the booking feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.codes import CODE_COLUMN
from staycast.operators import stays
from staycast.operators.rows import filter_by_keys
from staycast.operators.week_masks import build_week_masks, add_week_status
from staycast.session import STATE_STORE_CONF, apply_default_conf
from staycast.sources.figures import create_dataframe
from staycast.sources.merged import MergedTable
from staycast.sources.store import Store
from staycast.streaming.feeds import Feed

NIGHTS = "streamed_nights"
REJECTS = "streamed_rejects"
WEEKLY_PERFORMANCE = "weekly_performance"
CURRENT_BOOKINGS = "current_bookings"
WEEK_MASKS = "week_masks"
ALERTS = "closed_week_alerts"

_STATE_KEY = ["booking_id", "recorded_at"]
_STATE_VALUES = (CODE_COLUMN, "arrival_date", "departure_date", "gbv", "booking_status")
_ALERT_KEY = [*_STATE_KEY, "year", "week"]


def start_nights_streams(
    source: Feed, store: Store
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append booking nights, partitioned by country, and route confirmed bookings without nights to the rejects table."""
    bookings = source.read(store.spark, "bookings")
    return (
        source.append_to(
            store, NIGHTS, stays.explode_booking_nights(bookings, carry=["recorded_at"])
        ),
        source.append_to(store, REJECTS, stays.find_rejected_bookings(bookings)),
    )


def weekly_performance(store: Store) -> MergedTable:
    """Return the table of metrics per property and week, including the latest ``recorded_at`` of the week's stays."""
    return MergedTable(
        store.spark, store.path(WEEKLY_PERFORMANCE), _aggregate_weekly_totals
    )


def start_weekly_performance_stream(
    source: Feed, calendar: DataFrame, store: Store
) -> StreamingQuery:
    """Merge each micro-batch into the weekly totals. The table is the only state, so late data can update any week."""
    stay_weeks = stays.split_stays_by_week(
        source.read(store.spark, "bookings"), calendar
    )
    updates = stay_weeks.select(
        "country",
        *stays.WEEK_KEY,
        "revenue",
        "days_booked",
        stay_weeks.recorded_at.alias("last_recorded_at"),
    )
    return source.merge_into(
        store, WEEKLY_PERFORMANCE, weekly_performance(store), updates
    )


def current_bookings(store: Store) -> MergedTable:
    """Return the table of each booking's latest state, state count and earliest ``recorded_at``."""
    return MergedTable(store.spark, store.path(CURRENT_BOOKINGS), _get_latest_states)


def start_current_bookings_stream(source: Feed, store: Store) -> StreamingQuery:
    """Upsert new and amended bookings. A late-arriving older state never overwrites a newer one.

    The state store keeps only the key of every booking state seen, so that duplicates are never counted twice.
    """
    apply_default_conf(store.spark, STATE_STORE_CONF)
    states = (
        source.read(store.spark, "bookings")
        .select(*_STATE_KEY, *_STATE_VALUES)
        .dropDuplicates(_STATE_KEY)
    )
    history_columns = {
        "first_recorded_at": F.col("recorded_at"),
        "n_states": F.lit(1).cast("long"),
    }
    return source.merge_into(
        store,
        CURRENT_BOOKINGS,
        current_bookings(store),
        states.withColumns(history_columns),
    )


def alert_table(store: Store) -> MergedTable:
    """Return the alerts table. Alerts are append-only and unique, so merging needs no aggregation."""
    return MergedTable(store.spark, store.path(ALERTS), lambda alerts: alerts)


def read_closed_week_alerts(store: Store) -> DataFrame:
    """Return one alert per booking state and ``closed`` or ``not_listed`` week, with the nights booked in that week."""
    return alert_table(store).read()


def start_closed_week_alerts_stream(
    source: Feed, calendar: DataFrame, availability: DataFrame, store: Store
) -> StreamingQuery:
    """Append an alert whenever an incoming stay overlaps a week in which its property is closed or not listed.

    Availability is first aggregated into week bitmasks, one row per property and year, and each micro-batch
    joins only the masks it needs. New alerts are deduplicated against the stored ones, whose layers are
    compacted so that a batch reads only a few directories no matter how long the stream has run.
    """
    masks = store.write(WEEK_MASKS, build_week_masks(availability))
    stay_weeks = stays.split_stays_by_week(
        source.read(store.spark, "bookings"), calendar
    )
    stay_weeks = stay_weeks.select(*_STATE_KEY, *stays.WEEK_KEY, "days_booked")
    table = alert_table(store)
    # Merge an empty DataFrame so that the table is readable before the first batch.
    table.merge(
        "columns",
        create_dataframe(store.spark, [], _build_alerts(stay_weeks, masks).schema),
    )

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Caching gives Spark the batch's size, so a small batch is broadcast when filtering the masks.
        batch_df.persist()
        try:
            existing_alerts = table.read().where(_build_recorded_at_filter(batch_df))
            alerts = _build_alerts(
                batch_df, filter_by_keys(masks, batch_df, [CODE_COLUMN, "year"])
            ).distinct()
            table.merge(
                f"batch-{batch_id}",
                alerts.join(existing_alerts, _ALERT_KEY, "left_anti").select(
                    alerts.columns
                ),
            )
        finally:
            batch_df.unpersist()

    return source.for_each_batch(store, ALERTS, stay_weeks, append_new_alerts)


def _aggregate_weekly_totals(shares: DataFrame) -> DataFrame:
    return stays.aggregate_weekly_totals(
        shares, F.max("last_recorded_at").alias("last_recorded_at")
    )


def _get_latest_states(histories: DataFrame) -> DataFrame:
    latest = histories.groupBy("booking_id").agg(
        F.max_by(F.struct(*_STATE_VALUES, "recorded_at"), "recorded_at").alias("state"),
        F.min("first_recorded_at").alias("first_recorded_at"),
        F.sum("n_states").alias("n_states"),
    )
    return latest.select("booking_id", "state.*", "first_recorded_at", "n_states")


def _build_recorded_at_filter(batch_df: DataFrame) -> Column:
    """Build a predicate for the batch's ``recorded_at`` range.

    Duplicates have the same ``recorded_at``, so alert files outside this range can be skipped.
    """
    micros = F.unix_micros("recorded_at")
    bounds = batch_df.agg(F.min(micros), F.max(micros)).first()
    return F.col("recorded_at").between(
        *[F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds]
    )


def _build_alerts(stay_weeks: DataFrame, masks: DataFrame) -> DataFrame:
    reason = F.when(F.col("closed"), "closed").otherwise("not_listed")
    return (
        add_week_status(stay_weeks, masks)
        .where(F.col("closed") | ~F.col("listed"))
        .select(
            *_STATE_KEY,
            *stays.WEEK_KEY,
            reason.alias("reason"),
            F.col("days_booked").alias("n_nights"),
        )
    )
