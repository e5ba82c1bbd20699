"""DuckDB SQL for the weekly panel and its reports."""

from staycast.plans.bookings_sql import (
    AVAILABILITY_ROWS,
    PROPERTY_ROWS,
    WEEKLY_PERFORMANCE,
)
from staycast.plans.geography_sql import NEAREST_COAST, NEWEST_ELEVATIONS

_ATTRIBUTES = """accommodation_type, number_of_persons, bedroom_count, bathroom_count, has_wifi, has_pool,
       latitude, longitude, price, total2018, total2019"""
_BOOKED_WHILE_CLOSED = (
    "coalesce(availability = 0 AND (occupancy > 0 OR revenue > 0), false)"
)
_EXCEEDS_TOTALS = "coalesce(year < 2020 AND revenue > total2018 + total2019, false)"
_CLEAN = (
    f"NOT ({_BOOKED_WHILE_CLOSED} OR {_EXCEEDS_TOTALS} OR accommodation_type IS NULL)"
)
_MODELLED = f"{_CLEAN} AND availability <> 0 AND year < 2020"

WEEKLY_PANEL = f"""
WITH weeks AS (
    SELECT string_split(accommodation_code, '-')[1] AS country, accommodation_code, year, week, line_id,
           coalesce(availability, 0) AS availability, coalesce(revenue, 0) AS revenue,
           coalesce(days_booked, 0) AS days_booked, coalesce(occupancy, 0) AS occupancy
    FROM ({AVAILABILITY_ROWS}) FULL JOIN ({WEEKLY_PERFORMANCE}) USING (accommodation_code, year, week))
SELECT weeks.*, {_ATTRIBUTES}
FROM weeks LEFT JOIN ({PROPERTY_ROWS}) USING (country, accommodation_code)
"""

MODELLING_ROWS = f"SELECT * FROM ({WEEKLY_PANEL}) WHERE {_MODELLED}"

PANEL_QUARANTINE = f"""
WITH panel AS MATERIALIZED ({WEEKLY_PANEL})
SELECT country, accommodation_code, year, week, line_id, reason, availability, revenue, occupancy, total2018, total2019
FROM (SELECT *, 'booked_while_closed' AS reason FROM panel WHERE {_BOOKED_WHILE_CLOSED}
      UNION ALL SELECT *, 'exceeds_totals' FROM panel WHERE {_EXCEEDS_TOTALS}
      UNION ALL SELECT *, 'unknown_property' FROM panel WHERE accommodation_type IS NULL)
"""

CLEANED_PANEL = f"""
SELECT panel.*, elevation, if_near_coast, coalesce(distance_from_coast, -999) AS distance_from_coast
FROM ({WEEKLY_PANEL}) panel
LEFT JOIN ({NEWEST_ELEVATIONS}) USING (accommodation_code) JOIN ({NEAREST_COAST}) USING (accommodation_code)
WHERE {_CLEAN}
"""

BOOKED_WEEKS_PANEL = f"""
SELECT country, accommodation_code, year, week, line_id, availability, revenue, days_booked, occupancy, {_ATTRIBUTES},
       NOT (availability IS NULL OR {_BOOKED_WHILE_CLOSED} OR {_EXCEEDS_TOTALS}) AS is_clean
FROM ({WEEKLY_PERFORMANCE})
JOIN ({PROPERTY_ROWS}) USING (country, accommodation_code)
LEFT JOIN ({AVAILABILITY_ROWS}) USING (accommodation_code, year, week)
"""

BOOKED_WEEKS_QUARANTINE = f"""
WITH panel AS MATERIALIZED ({BOOKED_WEEKS_PANEL})
SELECT country, accommodation_code, year, week, line_id, reason, availability, revenue, occupancy, total2018, total2019
FROM (SELECT *, 'booked_while_closed' AS reason FROM panel WHERE {_BOOKED_WHILE_CLOSED}
      UNION ALL SELECT *, 'exceeds_totals' FROM panel WHERE {_EXCEEDS_TOTALS}
      UNION ALL SELECT *, 'no_availability' FROM panel WHERE availability IS NULL)
"""

PANEL_QUALITY_SUMMARY = f"""
SELECT country, year, count(*) AS panel_rows,
       count(*) FILTER ({_BOOKED_WHILE_CLOSED}) AS booked_while_closed,
       count(*) FILTER ({_EXCEEDS_TOTALS}) AS exceeds_totals,
       count(*) FILTER (accommodation_type IS NULL) AS unknown_property,
       count(*) FILTER ({_CLEAN}) AS clean_rows, count(*) FILTER ({_MODELLED}) AS modelling_rows,
       avg(availability) AS mean_availability, avg(occupancy) AS mean_occupancy,
       avg(availability) FILTER ({_MODELLED}) AS modelling_mean_availability,
       avg(occupancy) FILTER ({_MODELLED}) AS modelling_mean_occupancy
FROM ({WEEKLY_PANEL}) GROUP BY 1, 2
"""

LISTED_WEEKS = f"""
SELECT accommodation_code, count(*) AS listed_weeks, count(DISTINCT (year, week)) AS distinct_weeks,
       count(*) FILTER (availability = 0) AS closed_lines, avg(availability) AS mean_availability
FROM ({AVAILABILITY_ROWS}) GROUP BY 1
"""

COASTAL_SEASONALITY = f"""
SELECT country, if_near_coast, week, count(*) AS n_rows, count(DISTINCT accommodation_code) AS properties,
       avg(revenue) AS mean_revenue, avg(occupancy) AS mean_occupancy,
       sum(revenue) / nullif(sum(days_booked), 0) AS revenue_per_night
FROM ({MODELLING_ROWS}) JOIN ({NEAREST_COAST}) USING (accommodation_code) GROUP BY ALL
"""

WEEKLY_FEATURE_ENCODING = f"""
WITH counts AS (
    SELECT country, feature, coalesce(category, -999) AS category, count(*) AS n_rows
    FROM (FROM ({MODELLING_ROWS}) JOIN ({NEAREST_COAST}) USING (accommodation_code))
    UNPIVOT INCLUDE NULLS (category FOR feature IN (
        week, year, accommodation_type, number_of_persons, bedroom_count, bathroom_count,
        has_wifi, has_pool, if_near_coast))
    GROUP BY ALL)
SELECT country, feature, category,
       (row_number() OVER (PARTITION BY country, feature ORDER BY category) - 1)::INT AS category_index,
       (count(*) OVER (PARTITION BY country, feature))::INT AS n_categories, n_rows
FROM counts
"""
