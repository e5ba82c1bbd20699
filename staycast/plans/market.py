"""Reports on external market data."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import market
from staycast.sources.inputs import init_job


def house_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month count and total gross booking value per house from another agency's data."""
    return market.house_totals(init_job(spark, data_dir)["house_months"])


def listing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity and price ratios for marketplace listings."""
    return market.listing_ratios(init_job(spark, data_dir)["listings"])
