"""DuckDB SQL equivalents of the annual cohort and its reports."""

from staycast.plans.bookings_sql import PROPERTY_ROWS
from staycast.plans.geography_sql import NEAREST_COAST, NEWEST_ELEVATIONS

_COHORT = f"""
WITH members AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY row_no DESC, accommodation_code DESC)
              <= least(80, count(*) OVER (PARTITION BY country) // 5) AS holdout
    FROM ({PROPERTY_ROWS}) WHERE country IS NOT NULL AND weeks_in_2019 > 0 AND total2019 IS NOT NULL),
bounds AS (
    SELECT country, quantile_cont(total2019, 0.15) AS q15, quantile_cont(total2019, 0.85) AS q85,
           q15 - 4 * (q85 - q15) AS lower_bound, q85 + 4 * (q85 - q15) AS upper_bound
    FROM members WHERE NOT holdout GROUP BY 1)
SELECT *, least(greatest(total2019, lower_bound), upper_bound) AS target FROM members JOIN bounds USING (country)
"""

_LIST_PRICE_FORECAST = f"""
SELECT *, 2 * price * weeks_in_2019 AS predicted,
       coalesce(predicted / nullif(target, 0), CASE WHEN predicted <> 0 THEN 0 END) AS ratio,
       coalesce((predicted - target) / nullif(target, 0), CASE WHEN predicted <> 0 THEN 0 END) AS rel_error
FROM ({_COHORT}) WHERE price IS NOT NULL
"""

ANNUAL_COHORT = f"SELECT country, accommodation_code, weeks_in_2019, price, total2019, target, holdout FROM ({_COHORT})"

ANNUAL_TRAINING_TABLE = f"""
SELECT country, accommodation_code, accommodation_type, number_of_persons, bedroom_count, bathroom_count,
       has_wifi, has_pool, has_private_pool, elevation, coalesce(distance_from_coast, 1000) AS distance_from_coast,
       weeks_in_2019, target, holdout
FROM ({_COHORT})
LEFT JOIN ({NEWEST_ELEVATIONS}) USING (accommodation_code) JOIN ({NEAREST_COAST}) USING (accommodation_code)
"""

ANNUAL_OUTLIER_REPORT = f"""
SELECT country, q15, q85, lower_bound, upper_bound, count(*) AS n_properties,
       count(*) FILTER (total2019 < lower_bound) AS n_below, count(*) FILTER (total2019 > upper_bound) AS n_above,
       (n_below + n_above) / n_properties AS outlier_share
FROM ({_COHORT}) GROUP BY 1, 2, 3, 4, 5
"""

ANNUAL_TARGET_SUMMARY = f"""
SELECT country, count(*) AS n_properties, min(target) AS min_target, max(target) AS max_target,
       avg(target) AS mean_target, median(target) AS median_target, stddev_samp(target) AS std_target,
       mean_target - std_target AS lower_band, mean_target + std_target AS upper_band
FROM ({_COHORT}) WHERE NOT holdout GROUP BY 1
"""

ANNUAL_HIT_RATES = f"""
SELECT country, count(*) AS n_properties, count(*) FILTER (ratio BETWEEN 0.7 AND 1.3) AS within_30,
       count(*) FILTER (ratio BETWEEN 0.5 AND 1.5) AS within_50,
       count(*) FILTER (abs(predicted - target) < 3000) AS under_threshold,
       within_30 / n_properties AS within_30_share, within_50 / n_properties AS within_50_share,
       under_threshold / n_properties AS under_threshold_share,
       avg(ratio) AS mean_ratio, median(ratio) AS median_ratio, stddev_samp(ratio) AS std_ratio
FROM ({_LIST_PRICE_FORECAST}) GROUP BY 1
"""

ANNUAL_RATIO_QUANTILES = f"""
SELECT country, unnest([0, 10, 25, 50, 75, 100]) AS percent, count(*) AS n_properties,
       unnest(quantile_cont(ratio, [0, 0.1, 0.25, 0.5, 0.75, 1])) AS ratio,
       unnest(quantile_cont(rel_error, [0, 0.1, 0.25, 0.5, 0.75, 1])) AS rel_error
FROM (FROM ({_LIST_PRICE_FORECAST}) WHERE ratio IS NOT NULL) GROUP BY country
"""

REVENUE_ANOMALIES = f"""
SELECT country, accommodation_code, ratio, rel_error, total2019, predicted, max_total
FROM ({_LIST_PRICE_FORECAST}) WHERE target <> 0 AND ratio > 2
"""

ACTUAL_VS_PREDICTED_HISTOGRAM = f"""
WITH amounts AS (
    SELECT country, unnest(['actual', 'predicted']) AS series, unnest([target, predicted]) AS x
    FROM ({_LIST_PRICE_FORECAST})),
ranged AS (
    SELECT *, min(x) OVER peers AS lo, max(x) OVER peers AS hi FROM amounts
    WINDOW peers AS (PARTITION BY country, series))
SELECT country, series, if(lo = hi, 0, least(99, floor(100 * (x - lo) / (hi - lo))))::INT AS bin,
       lo AS range_low, hi AS range_high, count(*) AS n_values
FROM ranged GROUP BY ALL
"""

ANNUAL_ERROR_HISTOGRAMS = f"""
WITH measures AS (
    SELECT country, unnest(['ratio', 'rel_error']) AS measure, unnest([ratio, rel_error]) AS x
    FROM ({_LIST_PRICE_FORECAST})),
ranged AS (
    SELECT *, min(x) OVER peers AS lo, max(x) OVER peers AS hi FROM measures WHERE x IS NOT NULL
    WINDOW peers AS (PARTITION BY country, measure)),
binned AS (SELECT *, if(lo = hi, 0, least(1999, floor(2000 * (x - lo) / (hi - lo))))::INT AS bin FROM ranged)
SELECT country, measure, bin, lo AS range_low, hi AS range_high, count(*) AS n_values,
       lo + bin * (hi - lo) / 2000 AS bin_low
FROM binned GROUP BY ALL
"""
