"""DuckDB SQL for the training run reports."""

from staycast.plans.bookings_sql import nan_to_null_sql

_RUNS = nan_to_null_sql("training_runs")
_LINES = f"SELECT DISTINCT * FROM ({nan_to_null_sql('training_logs')})"
_VALIDATION_LINES = (
    f"SELECT * FROM ({_LINES}) WHERE log_name = 'test' AND rmse IS NOT NULL"
)
_SETTINGS = "learning_rate, l2_lambda, iterations, tree_depth"

LEARNING_CURVES = f"""
WITH lines AS ({_LINES})
SELECT run_id, fold, iter, country, target, learn.rmse AS train_rmse, test.rmse AS test_rmse
FROM (FROM lines WHERE log_name = 'learn') learn
FULL JOIN (FROM lines WHERE log_name = 'test') test USING (run_id, fold, iter)
LEFT JOIN training_runs USING (run_id)
"""

CV_BEST_ITERATION = f"""
WITH lines AS (SELECT *, count(DISTINCT fold) OVER (PARTITION BY run_id)::INT AS n_folds FROM ({_VALIDATION_LINES}))
SELECT run_id, n_folds, iter AS best_iter, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS std_rmse
FROM lines GROUP BY 1, 2, 3 HAVING count(*) = n_folds
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(mean_rmse, 9), iter) = 1
"""

RUN_LEADERBOARD = f"""
SELECT country, target, run_id, {_SETTINGS}, best_iter, mean_rmse,
       first_value(mean_rmse) OVER ranking AS best_rmse, (row_number() OVER ranking)::INT AS run_rank
FROM ({_RUNS}) JOIN ({CV_BEST_ITERATION}) USING (run_id)
WINDOW ranking AS (PARTITION BY country, target ORDER BY round(mean_rmse, 9), run_id)
"""

EARLY_STOPPING_POINTS = f"""
WITH lines AS (
    SELECT run_id, fold, iter, max(iter) OVER (PARTITION BY run_id, fold) AS last_iter,
           min({{'rmse': rmse, 'iter': iter}}) OVER (PARTITION BY run_id, fold ORDER BY iter) AS best
    FROM ({_VALIDATION_LINES}))
SELECT run_id, fold, patience, iter AS stop_iter, iter - best.iter >= patience AS stopped,
       best.iter AS best_iter, best.rmse AS best_rmse, last_iter - iter AS rounds_saved
FROM (SELECT *, unnest([500, 20]) AS patience FROM lines)
WHERE stopped OR iter = last_iter
QUALIFY row_number() OVER (PARTITION BY run_id, fold, patience ORDER BY iter) = 1
"""

RUN_OUTCOMES = f"""
WITH finals AS (
    SELECT * FROM ({_LINES}) WHERE rmse IS NOT NULL
    QUALIFY iter = max(iter) OVER (PARTITION BY run_id, fold, log_name))
SELECT run_id, country, target, {_SETTINGS},
       avg(rmse) FILTER (log_name = 'learn') AS train_rmse, avg(rmse) FILTER (log_name = 'test') AS test_rmse
FROM ({_RUNS}) LEFT JOIN finals USING (run_id) GROUP BY ALL
"""
