"""DuckDB SQL for the market reports."""

from staycast.plans.bookings_sql import nan_to_null_sql

HOUSE_TOTALS = f"""
SELECT agency_house_id, count(*) AS n_months, count(gbv) AS months_with_gbv,
       coalesce(sum(gbv), 0) AS total_gbv
FROM ({nan_to_null_sql("house_months")}) WHERE agency_house_id IS NOT NULL GROUP BY ALL
"""

LISTING_RATIOS = f"""
SELECT listing_id,
       accommodates / nullif(beds, 0) AS accom_per_bed,
       bathrooms / nullif(beds, 0) AS baths_per_bed,
       guests_included / nullif(accommodates, 0) AS extra_guest_ratio,
       (price_avg / nullif(price, 0) - 1) * 100 AS price_surge_percent,
       price_std / nullif(price, 0) * 100 AS price_std_percent,
       cleaning_fee / nullif(price, 0) * 100 AS cleaning_fee_percent,
       extra_people / nullif(price, 0) * 100 AS guest_fee_percent
FROM ({nan_to_null_sql("listings")})
"""
