"""DuckDB SQL equivalents of the blocking reports, as of 2020-03-01."""

from staycast.plans.bookings_sql import RECORDED_NIGHTS

_DAY = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND {0}[-4:] <> '0000' "
    "THEN try_strptime({0}, '%d-%m-%Y')::DATE END"
)

BLOCKED_DAYS = f"""
WITH periods AS (
    SELECT accommodation_code, origin, {_DAY.format("start_date")} AS first_day, {_DAY.format("end_date")} AS last_day
    FROM blockings),
days AS (
    SELECT accommodation_code, origin,
           first_day + unnest(range(least(last_day, DATE '2021-03-01') - first_day + 1))::INT AS blocked_date
    FROM periods WHERE first_day < DATE '2021-03-01' AND last_day >= first_day)
SELECT *, year(blocked_date)::INT AS year, month(blocked_date)::INT AS month FROM days
"""

BLOCKED_DAYS_BY_MONTH = f"""
WITH months AS (SELECT DISTINCT accommodation_code, unnest(range(1, 13))::INT AS month FROM blockings)
SELECT accommodation_code, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       count(blocked_date) AS blocked_days
FROM months LEFT JOIN ({BLOCKED_DAYS}) USING (accommodation_code, month) GROUP BY ALL
"""

STAYS_ON_BLOCKED_DAYS = f"""
WITH nights AS (SELECT DISTINCT accommodation_code, booking_id, night FROM ({RECORDED_NIGHTS})),
blocked AS (SELECT DISTINCT accommodation_code, blocked_date AS night, blocked_date FROM ({BLOCKED_DAYS}))
SELECT accommodation_code, booking_id, count(*) AS n_nights, count(blocked_date) AS blocked_nights,
       min(blocked_date) AS first_blocked, max(blocked_date) AS last_blocked
FROM nights LEFT JOIN blocked USING (accommodation_code, night) GROUP BY ALL HAVING blocked_nights > 0
"""
