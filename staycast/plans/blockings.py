"""Reports on blocking periods, during which a property is unavailable for rent."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import blockings
from staycast.sources.inputs import init_job

# Snapshot date of the exports. Blockings are counted up to one year after this date.
EXPORT_DAY = datetime.date(2020, 3, 1)


def blocked_days(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXPORT_DAY
) -> DataFrame:
    """Explode owner and migrated blocking periods into one row per day, up to one year after ``as_of``."""
    return blockings.blocked_days(init_job(spark, data_dir)["blockings"], as_of)


def blocked_days_by_month(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXPORT_DAY
) -> DataFrame:
    """Count blocked days per property and calendar month across all years."""
    return blockings.count_blocked_days_by_month(
        init_job(spark, data_dir)["blockings"], as_of
    )


def stays_on_blocked_days(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXPORT_DAY
) -> DataFrame:
    """Find confirmed bookings that overlap their property's blocked days."""
    inputs = init_job(spark, data_dir)
    return blockings.find_stays_on_blocked_days(
        inputs["bookings"], inputs["blockings"], as_of
    )
