"""DuckDB SQL for the property profiling reports."""

from staycast.plans.bookings_sql import PROPERTY_ROWS
from staycast.plans.geography_sql import PROPERTY_FEATURE_TABLE

PROPERTY_NULL_PROFILE = f"""
SELECT owner AS country, column_name, count(*) FILTER (missing) AS null_count, null_count / count(*) AS null_share
FROM (SELECT country AS owner, COLUMNS(*) IS NULL FROM ({PROPERTY_ROWS}))
UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (owner))))
GROUP BY 1, 2 HAVING null_count > 0
"""

COUNTRY_PROPERTY_COUNTS = f"""
SELECT country, count(*) AS properties, count(*) FILTER (if_near_coast = 1) AS coastal,
       count(*) FILTER (if_near_coast = 1 AND max_total = 0) AS coastal_never_earned,
       count(*) FILTER (elevation IS NULL) AS without_elevation,
       count(*) FILTER (total2019 = 0 AND weeks_in_2019 IS DISTINCT FROM 0) AS offered_without_revenue,
       count(*) FILTER (string_split(accommodation_code, '-')[1] IS DISTINCT FROM country) AS code_mismatches
FROM ({PROPERTY_FEATURE_TABLE}) GROUP BY 1
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT country, accommodation_code, name, x FROM (FROM ({PROPERTY_FEATURE_TABLE}) WHERE country IS NOT NULL)
    UNPIVOT INCLUDE NULLS (x FOR name IN (
        accommodation_type, total2017, elevation, distance_from_coast, if_near_coast, number_of_persons,
        bedroom_count, bathroom_count, has_wifi, has_pool, has_private_pool)))
SELECT a.country, a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (accommodation_code) GROUP BY 1, 2, 3
"""

FEATURE_HISTOGRAMS_BY_TYPE = f"""
WITH cohort AS (
    FROM ({PROPERTY_FEATURE_TABLE})
    WHERE country IS NOT NULL AND weeks_in_2019 > 0 AND total2019 IS NOT NULL AND accommodation_type IN (1, 2, 3)),
ranged AS (
    SELECT country, accommodation_type, feature, x, min(x) OVER peers AS lo, max(x) OVER peers AS hi
    FROM cohort UNPIVOT (x FOR feature IN (
        bathroom_count, bedroom_count, elevation, number_of_persons, distance_from_coast, total2019, weeks_in_2019))
    WINDOW peers AS (PARTITION BY country, accommodation_type, feature)),
binned AS (SELECT *, if(lo = hi, 0, least(99, floor(100 * (x - lo) / (hi - lo))))::INT AS bin FROM ranged)
SELECT country, accommodation_type, feature, bin, lo + bin * (hi - lo) / 100 AS bin_low, count(*) AS n_values
FROM binned GROUP BY ALL
"""
