"""DuckDB SQL equivalent of the report on unseen categories in the forecast features."""

from staycast.plans.geography_sql import NEAREST_COAST
from staycast.plans.panel_sql import MODELLING_ROWS, WEEKLY_FEATURE_ENCODING

UNSEEN_CATEGORY_REPORT = f"""
WITH dictionary AS MATERIALIZED ({WEEKLY_FEATURE_ENCODING}),
forecast_weeks AS (
    SELECT *, 2019 AS year, unnest(range(1, 53))::INT AS week
    FROM accommodations JOIN ({NEAREST_COAST}) USING (accommodation_code)
    WHERE accommodation_code NOT IN (SELECT accommodation_code FROM ({MODELLING_ROWS}))
      AND country IN (SELECT country FROM dictionary)),
categories AS (
    SELECT DISTINCT country, accommodation_code, feature, coalesce(category, -999) AS category
    FROM forecast_weeks
    UNPIVOT INCLUDE NULLS (category FOR feature IN (
        week, year, accommodation_type, number_of_persons, bedroom_count, bathroom_count,
        has_wifi, has_pool, if_near_coast)))
SELECT *, count(*) OVER (PARTITION BY country, feature, category) AS n_properties
FROM categories ANTI JOIN dictionary USING (country, feature, category)
"""
