"""Weekly metrics table, updated incrementally with late-arriving bookings and availability corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.codes import extract_country
from staycast.functions.numbers import null_to_zero
from staycast.operators import stays
from staycast.operators.panel import METRIC_COLUMNS, ROW_KEY
from staycast.sources.inputs import Inputs
from staycast.sources.merged import MergedTable
from staycast.sources.store import Store

CURRENT_WEEKS = "current_weeks"


def current_weeks(store: Store) -> MergedTable:
    """Return the table of booking totals and latest availability (highest ``line_id``), one row per property-week."""
    return MergedTable(store.spark, store.path(CURRENT_WEEKS), _combine)


def merge_delivery(delivery: Inputs, store: Store, delivery_name: str) -> bool:
    """Merge a delivery's bookings and availability records, creating the table on the first delivery.

    Idempotent: returns False and leaves the table unchanged if ``delivery_name`` has already been applied.
    """
    weekly_stays = stays.split_stays_by_week(
        delivery["bookings"], delivery["week_calendar"]
    )
    weekly_stays = weekly_stays.select(
        "country", *stays.WEEK_KEY, "revenue", "days_booked"
    )
    availability = delivery["weekly_availability"].withColumns(
        {"country": extract_country(), "days_booked": F.lit(0)}
    )
    return current_weeks(store).merge(
        delivery_name, weekly_stays.unionByName(availability, allowMissingColumns=True)
    )


def _combine(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per property-week, summing bookings and keeping the latest availability.

    Repartitioning first avoids map-side aggregation. Most keys have a single row, so it would not
    reduce the shuffle and would spill each task's entire input.
    """
    rows = rows.repartition(*stays.WEEK_KEY)
    latest_line_aggs = F.max("line_id").alias("line_id"), null_to_zero(
        F.max_by("availability", "line_id")
    ).alias("availability")
    return stays.aggregate_weekly_totals(rows, *latest_line_aggs).select(
        *ROW_KEY, "availability", *METRIC_COLUMNS
    )
