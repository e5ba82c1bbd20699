"""DuckDB SQL equivalents of the booking reports, computed at nightly grain and not optimized for speed."""

from pyspark.sql.types import DoubleType

from staycast.sources.schemas import SCHEMAS


def nan_to_null_sql(table: str) -> str:
    """Build a query that selects from ``table`` with NaN replaced by null.

    Values are compared as strings because DuckDB assumes a column has no NaN unless its Parquet statistics show one.
    """
    double_columns = [
        field.name for field in SCHEMAS[table] if field.dataType == DoubleType()
    ]
    replacements = ", ".join(
        f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
        for name in double_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


BOOKING_ROWS = nan_to_null_sql("bookings")
PROPERTY_ROWS = nan_to_null_sql("accommodations")
AVAILABILITY_ROWS = nan_to_null_sql("weekly_availability")

_DAY = (
    "CASE WHEN regexp_full_match({0}[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0}[:4] <> '0000' "
    "THEN try_cast({0}[:10] AS DATE) END"
)

DATED_BOOKINGS = f"""
SELECT *, string_split(accommodation_code, '-')[1] AS country,
       {_DAY.format("arrival_date")} AS arrival,
       {_DAY.format("departure_date")} AS departure,
       {_DAY.format("booking_date")} AS booked
FROM ({BOOKING_ROWS})
"""

RECORDED_NIGHTS = f"""
SELECT country, accommodation_code, booking_id, recorded_at,
       arrival AS arrival_date, departure AS departure_date, booked AS booking_date,
       arrival + unnest(range(departure - arrival))::INT AS night, gbv / (departure - arrival) AS revenue
FROM ({DATED_BOOKINGS})
WHERE booking_status = 'BOOKING' AND accommodation_code IS NOT NULL AND departure > arrival
"""

BOOKING_NIGHTS = f"SELECT * EXCLUDE (recorded_at) FROM ({RECORDED_NIGHTS})"

REJECTED_BOOKINGS = f"""
SELECT booking_id, accommodation_code, arrival_date, departure_date, gbv,
       CASE WHEN accommodation_code IS NULL THEN 'no_code'
            WHEN arrival IS NULL OR departure IS NULL THEN 'bad_date'
            WHEN departure = arrival THEN 'zero_nights'
            WHEN departure < arrival THEN 'negative_nights' END AS reason
FROM ({DATED_BOOKINGS})
WHERE booking_status = 'BOOKING' AND reason IS NOT NULL
"""

NIGHTS_IN_WEEKS = f"""
SELECT n.*, c.year, c.week
FROM ({RECORDED_NIGHTS}) n JOIN week_calendar c ON n.night BETWEEN c.week_start AND c.week_start + 6
"""

NIGHTS_BY_WEEK = f"""
SELECT country, accommodation_code, booking_id, night, revenue, year, week, week_start, week_start + 7 AS week_end
FROM ({RECORDED_NIGHTS}) LEFT JOIN week_calendar ON night BETWEEN week_start AND week_start + 6
"""

WEEKLY_PERFORMANCE = f"""
SELECT country, accommodation_code, year, week,
       coalesce(sum(revenue), 0) AS revenue, count(*) AS days_booked, count(*) / 7 AS occupancy
FROM ({NIGHTS_IN_WEEKS}) GROUP BY ALL
"""

PROPERTY_DRILL_DOWN = f"""
SELECT accommodation_code, year, week, booking_id, min(night) AS first_night, max(night) AS last_night,
       count(*) AS days_booked, coalesce(sum(revenue), 0) AS revenue
FROM ({NIGHTS_IN_WEEKS})
WHERE week = 32 AND accommodation_code = (
    SELECT accommodation_code FROM bookings WHERE accommodation_code IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
GROUP BY ALL
"""

REVENUE_RECONCILIATION = f"""
WITH nights AS (
    SELECT country, revenue,
           (SELECT count(*) FROM week_calendar WHERE night BETWEEN week_start AND week_start + 6) AS n_weeks
    FROM ({RECORDED_NIGHTS})),
amounts AS (
    SELECT country, gbv AS confirmed FROM ({DATED_BOOKINGS}) WHERE booking_status = 'BOOKING'
    UNION ALL BY NAME
    SELECT string_split(accommodation_code, '-')[1] AS country, gbv AS rejected FROM ({REJECTED_BOOKINGS})
    UNION ALL BY NAME SELECT country, revenue AS outside FROM nights WHERE n_weeks = 0
    UNION ALL BY NAME SELECT country, revenue * (n_weeks - 1) AS twice FROM nights WHERE n_weeks > 1
    UNION ALL BY NAME SELECT country, revenue AS weekly FROM ({WEEKLY_PERFORMANCE}))
SELECT country, coalesce(sum(confirmed), 0) AS confirmed_gbv, coalesce(sum(rejected), 0) AS rejected_gbv,
       coalesce(sum(outside), 0) AS outside_revenue, coalesce(sum(twice), 0) AS overlap_revenue,
       coalesce(sum(weekly), 0) AS weekly_revenue
FROM amounts GROUP BY ALL
"""

LEDGER_TOTALS_CHECK = f"""
WITH properties AS ({PROPERTY_ROWS}),
ledger AS (
    SELECT accommodation_code, 2018 AS year, total2018 AS ledger_total FROM properties
    UNION ALL SELECT accommodation_code, 2019, total2019 FROM properties)
SELECT l.accommodation_code, l.year, ledger_total, count(night) AS n_nights,
       coalesce(sum(revenue), 0) AS booked_revenue, booked_revenue / nullif(ledger_total, 0) AS ratio
FROM ledger l LEFT JOIN ({RECORDED_NIGHTS}) n ON n.accommodation_code = l.accommodation_code AND year(night) = l.year
GROUP BY 1, 2, 3
"""

OVERBOOKED_NIGHTS = f"""
SELECT accommodation_code, night, count(*) AS n_rows, count(DISTINCT booking_id) AS n_bookings,
       min(booking_id) AS first_booking_id, max(booking_id) AS last_booking_id,
       if(n_bookings > 1, 'overlap', 'repeat') AS cause, coalesce(sum(revenue), 0) AS revenue
FROM ({RECORDED_NIGHTS}) GROUP BY 1, 2 HAVING count(*) > 1
"""

_KEY_AUDIT = """
SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (code IS NULL) AS null_code_rows,
       count(*) FILTER (NOT regexp_full_match(code, '[A-Z]{{2}}-[0-9]{{5}}-[0-9]{{2}}')) AS malformed_code_rows,
       count(DISTINCT code) AS distinct_codes,
       count(DISTINCT code) FILTER (code NOT IN (SELECT accommodation_code FROM accommodations)) AS unknown_codes,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(accommodation_code) AS n FROM {table} GROUP BY accommodation_code)) AS top_code_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS surplus_rows
FROM (SELECT accommodation_code AS code FROM {table})
"""

INPUT_KEY_AUDIT = "UNION ALL".join(
    [
        _KEY_AUDIT.format(table="bookings", key="booking_id"),
        _KEY_AUDIT.format(
            table="weekly_availability", key="accommodation_code, year, week"
        ),
        _KEY_AUDIT.format(
            table="blockings", key="accommodation_code, start_date, end_date"
        ),
        _KEY_AUDIT.format(table="elevation_responses", key="accommodation_code"),
    ]
)

BOOKING_PACE = f"""
WITH moments AS (
    SELECT *, week_start - 7 * weeks_ahead AS cutoff, week_start + 6 >= DATE '2020-03-01' AS is_open
    FROM (SELECT *, unnest(range(53))::INT AS weeks_ahead FROM week_calendar)),
sums AS (
    SELECT country, year, week, weeks_ahead, is_open,
           if(cutoff <= DATE '2020-03-01', coalesce(sum(gbv) FILTER (booked < cutoff), 0), NULL) AS booked_revenue,
           coalesce(sum(gbv), 0) AS total_revenue
    FROM ({DATED_BOOKINGS}) JOIN moments ON arrival BETWEEN week_start AND week_start + 6
    WHERE booking_status = 'BOOKING' AND accommodation_code IS NOT NULL AND departure > arrival
    GROUP BY country, year, week, weeks_ahead, is_open, cutoff),
shares AS (SELECT *, if(is_open, NULL, booked_revenue / nullif(total_revenue, 0)) AS share FROM sums)
SELECT s.*, p.share AS prior_share, if(s.is_open, s.booked_revenue / nullif(p.share, 0), NULL) AS projected_revenue
FROM shares s LEFT JOIN shares p
  ON p.country = s.country AND p.year = s.year - 1 AND p.week = s.week AND p.weeks_ahead = s.weeks_ahead
"""
