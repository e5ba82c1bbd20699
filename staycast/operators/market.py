"""Transformations for external market data: marketplace listings and another agency's houses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.numbers import sum_or_zero
from staycast.operators.rows import conform

HOUSE_KEY = "agency_house_id"

# Maps the agency's column names to the matching columns in our property schema.
HOUSE_ATTRIBUTES = {
    "max_persons": "number_of_persons",
    "no_bedrooms": "bedroom_count",
    "no_bathrooms": "bathroom_count",
    "internet": "has_wifi",
    "pool": "has_pool",
    "gps_latitude": "latitude",
    "gps_longitude": "longitude",
}


def listing_ratios(listings: DataFrame) -> DataFrame:
    """Compute capacity and price ratios per listing. A ratio is null if an input is null or its divisor is 0."""
    return listings.select(
        "listing_id",
        F.try_divide("accommodates", "beds").alias("accom_per_bed"),
        F.try_divide("bathrooms", "beds").alias("baths_per_bed"),
        F.try_divide("guests_included", "accommodates").alias("extra_guest_ratio"),
        ((F.try_divide("price_avg", "price") - 1) * 100).alias("price_surge_percent"),
        (F.try_divide("price_std", "price") * 100).alias("price_std_percent"),
        (F.try_divide("cleaning_fee", "price") * 100).alias("cleaning_fee_percent"),
        (F.try_divide("extra_people", "price") * 100).alias("guest_fee_percent"),
    )


def house_totals(house_months: DataFrame) -> DataFrame:
    """Return each house's month count, number of months with a gross booking value (GBV), and total GBV."""
    return (
        house_months.where(F.col(HOUSE_KEY).isNotNull())
        .groupBy(HOUSE_KEY)
        .agg(
            F.count("*").alias("n_months"),
            F.count("gbv").alias("months_with_gbv"),
            sum_or_zero("gbv").alias("total_gbv"),
        )
    )


def build_house_profiles(house_months: DataFrame, year: int) -> DataFrame:
    """Return each house's latest attributes in our schema, plus its months with GBV and total GBV in ``year``."""
    gbv_in_year = F.when(F.year("month_start") == year, F.col("gbv"))
    houses = (
        house_months.where(F.col(HOUSE_KEY).isNotNull())
        .groupBy(HOUSE_KEY)
        .agg(
            F.count(gbv_in_year).alias(f"months_{year}"),
            sum_or_zero(gbv_in_year).alias(f"gbv_{year}"),
            F.max_by(F.struct(*HOUSE_ATTRIBUTES), "id").alias("latest"),
        )
    )
    return conform(
        houses.select("*", "latest.*"), rename=HOUSE_ATTRIBUTES, drop=["latest"]
    )
