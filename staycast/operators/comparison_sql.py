"""DuckDB SQL equivalent of the paired prediction comparison."""

# Expects a ``scored`` table with columns country, accommodation_code, actual, previous and latest.
PAIRED_ERRORS = """
    WITH paired AS (
        SELECT *, (latest - actual) ** 2 - (previous - actual) ** 2 AS change
        FROM scored WHERE isfinite(actual) AND isfinite(previous) AND isfinite(latest)
    ), countries AS (
        SELECT country, count(*) AS n_rows,
               sqrt(avg((previous - actual) ** 2)) AS previous_rmse, sqrt(avg((latest - actual) ** 2)) AS current_rmse,
               avg(latest - previous) AS mean_shift, avg(abs(latest - previous)) AS mean_abs_shift,
               avg(change) AS mse_change
        FROM paired GROUP BY country
    ), residuals AS (
        SELECT country, sum(change - mse_change) AS residual
        FROM paired JOIN countries USING (country) GROUP BY country, accommodation_code
    ), spreads AS (
        SELECT country, count(*) AS n_properties, sum(residual ** 2) AS squares FROM residuals GROUP BY country
    )
    SELECT country, n_properties, n_rows, previous_rmse, current_rmse, mean_shift, mean_abs_shift, mse_change,
           sqrt(squares * n_properties / nullif(n_properties - 1, 0)) / n_rows AS standard_error,
           CASE WHEN mse_change > 2 * standard_error THEN 'worse'
                WHEN mse_change < -2 * standard_error THEN 'better'
                ELSE 'unclear' END AS verdict
    FROM countries JOIN spreads USING (country)
"""
