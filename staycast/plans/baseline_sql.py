"""DuckDB SQL equivalents of the seasonal baseline and its error reports."""

from staycast.plans.panel_sql import MODELLING_ROWS

SEASONAL_BASELINE_FORECAST = f"""
WITH weeks AS MATERIALIZED ({MODELLING_ROWS}),
peers AS (
    SELECT country, accommodation_type, week, count(*) AS n,
           avg(revenue) AS mean_revenue, avg(occupancy) AS mean_occupancy
    FROM weeks WHERE year < 2019 GROUP BY ALL)
SELECT country, accommodation_code, year, week, line_id, accommodation_type, availability, revenue, occupancy,
       coalesce(n, 0) AS n_peers, coalesce(mean_revenue, 0) AS predicted_revenue,
       coalesce(mean_occupancy, 0) AS predicted_occupancy
FROM weeks LEFT JOIN peers USING (country, accommodation_type, week)
"""

PREDICTION_ERRORS = f"""
SELECT country, accommodation_code, year, week, line_id, revenue, predicted_revenue,
       predicted_revenue - revenue AS error,
       error / nullif(revenue, 0) AS rel_error_skip,
       coalesce(rel_error_skip, -1) AS rel_error_sentinel,
       coalesce(rel_error_skip, CASE WHEN predicted_revenue <> 0 THEN 0 END) AS rel_error_zero,
       predicted_revenue / nullif(revenue, 0) AS ratio_skip,
       coalesce(ratio_skip, -1) AS ratio_sentinel,
       coalesce(ratio_skip, CASE WHEN predicted_revenue <> 0 THEN 0 END) AS ratio_zero
FROM ({SEASONAL_BASELINE_FORECAST})
"""

REGRESSION_METRICS = f"""
WITH outcomes AS (
    SELECT country, unnest(['revenue', 'occupancy']) AS target, unnest([revenue, occupancy]) AS y,
           unnest([predicted_revenue, predicted_occupancy]) AS p
    FROM ({SEASONAL_BASELINE_FORECAST}))
SELECT country, target, count(*) AS n_rows, count(*) FILTER (y = 0) AS zero_actuals,
       count(*) FILTER (p = 0) AS zero_predictions, sqrt(avg((p - y) ^ 2)) AS rmse, avg(abs(p - y)) AS mae,
       avg((p - y) / nullif(y, 0)) AS mean_rel_error, avg(p / nullif(y, 0)) AS mean_ratio
FROM outcomes GROUP BY 1, 2
"""

SEASONAL_CURVE = f"""
SELECT country, week, count(*) AS n_rows,
       sum(revenue) AS revenue_sum, sum(predicted_revenue) AS predicted_revenue_sum, sum(occupancy) AS occupancy_sum,
       sum(predicted_occupancy) AS predicted_occupancy_sum, sum(availability) AS availability_sum,
       avg(revenue) AS revenue_mean, avg(predicted_revenue) AS predicted_revenue_mean, avg(occupancy) AS occupancy_mean,
       avg(predicted_occupancy) AS predicted_occupancy_mean, avg(availability) AS availability_mean
FROM ({SEASONAL_BASELINE_FORECAST}) GROUP BY ALL
"""

ANNUAL_REVENUE_RATIO = f"""
WITH years AS (
    SELECT country, accommodation_code, year, sum(revenue) AS revenue, sum(predicted_revenue) AS predicted_revenue,
           coalesce(sum(predicted_revenue) / nullif(sum(revenue), 0), -1) AS ratio
    FROM ({SEASONAL_BASELINE_FORECAST}) GROUP BY ALL)
SELECT *, count(*) OVER peers AS country_rows, avg(ratio) OVER peers AS country_mean_ratio,
       stddev_pop(ratio) OVER peers AS country_std_ratio
FROM years WINDOW peers AS (PARTITION BY country)
"""

PROPERTY_WEEK_TOTALS = f"""
SELECT country, accommodation_code, week, count(*) AS n_rows, sum(f.revenue) AS revenue,
       sum(f.predicted_revenue) AS predicted_revenue, sqrt(avg((f.predicted_revenue - f.revenue) ^ 2)) AS rmse
FROM ({SEASONAL_BASELINE_FORECAST}) f GROUP BY ALL
"""

LARGE_ERROR_WEEKS = f"""
SELECT country, accommodation_code, year, week, line_id, revenue, predicted_revenue, error, ratio_skip AS ratio
FROM ({PREDICTION_ERRORS}) WHERE abs(error) > 1000
"""

ERROR_HISTOGRAMS = f"""
WITH measures AS (
    SELECT country, unnest(['error', 'ratio']) AS measure,
           unnest([predicted_revenue - revenue, coalesce(predicted_revenue / nullif(revenue, 0), -1)]) AS x
    FROM ({SEASONAL_BASELINE_FORECAST})),
ranged AS (
    SELECT *, min(x) OVER peers AS lo, max(x) OVER peers AS hi FROM measures
    WINDOW peers AS (PARTITION BY country, measure))
SELECT country, measure, if(lo = hi, 0, least(999, floor(1000 * (x - lo) / (hi - lo))))::INT AS bin,
       lo AS range_low, hi AS range_high, count(*) AS n_values
FROM ranged GROUP BY ALL
"""

_ITERATION = """,
levels{next} AS (
    SELECT accommodation_code, coalesce(sum(occupancy) / nullif(sum(idx), 0), 0) AS level
    FROM weeks JOIN indexes{last} USING (country, week) GROUP BY ALL),
indexes{next} AS MATERIALIZED (
    SELECT country, week, count(*) AS n_rows, avg(occupancy) AS mean_occupancy,
           coalesce(sum(occupancy) / nullif(sum(level), 0), 0) AS idx
    FROM weeks JOIN levels{next} USING (accommodation_code) GROUP BY ALL)"""

SEASONAL_INDEX_FIT = f"""
WITH weeks AS MATERIALIZED ({MODELLING_ROWS}),
indexes0 AS (SELECT DISTINCT country, week, 1::DOUBLE AS idx FROM weeks)
{"".join(_ITERATION.format(last=step, next=step + 1) for step in range(10))}
SELECT country, week, n_rows, mean_occupancy, idx / nullif(avg(idx) OVER (PARTITION BY country), 0) AS seasonal_index
FROM indexes10
"""
