"""DuckDB SQL for the geographic reports, using a plain range join instead of a grid index."""

from staycast.plans.bookings_sql import PROPERTY_ROWS, nan_to_null_sql

_NUMBER = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"

COASTLINE_VERTICES = rf"""
WITH shapes AS (
    SELECT shape_id, string_split(regexp_replace(wkt, 'MULTILINESTRING|[()''"]', '', 'g'), ',') AS pieces
    FROM coastline_shapes),
numbered AS (SELECT shape_id, generate_subscripts(pieces, 1)::INT AS vertex_no, unnest(pieces) AS piece FROM shapes)
SELECT shape_id, vertex_no,
       try_cast(regexp_extract_all(piece, '\S+')[1] AS DOUBLE) AS longitude,
       try_cast(regexp_extract_all(piece, '\S+')[2] AS DOUBLE) AS latitude
FROM numbered WHERE regexp_full_match(piece, '\s*{_NUMBER}\s+{_NUMBER}\s*')
"""

EUROPE_COASTLINE = f"""
SELECT * FROM ({COASTLINE_VERTICES})
WHERE longitude BETWEEN -10.584508 AND 31.264335 AND latitude BETWEEN 36.080757 AND 71.147963
"""

PARSED_REPLIES = r"""
WITH tails AS (
    SELECT *, CASE WHEN contains(body, '"srtm3":') THEN substr(body, strpos(body, '"srtm3":') + 8) END AS tail
    FROM elevation_responses),
fields AS (SELECT *, CASE WHEN contains(tail, ',') THEN trim(split_part(tail, ',', 1), ' ') END AS field FROM tails)
SELECT request_id, accommodation_code, requested_at,
       CASE WHEN regexp_full_match(field, '[-+]?[0-9]+(\.[0-9]+)?') THEN try_cast(field AS DOUBLE) END AS elevation
FROM fields
"""

NEWEST_ELEVATIONS = f"""
SELECT accommodation_code, request_id, elevation FROM ({PARSED_REPLIES}) WHERE elevation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY accommodation_code ORDER BY request_id DESC) = 1
"""

ELEVATION_ENRICHMENT = f"""
SELECT accommodation_code, latitude, longitude, request_id, elevation
FROM ({PROPERTY_ROWS}) LEFT JOIN ({NEWEST_ELEVATIONS}) USING (accommodation_code)
"""

_BOXES = f"""
SELECT accommodation_code, latitude, longitude,
       latitude - degrees(30 / 6371) AS min_latitude, latitude + degrees(30 / 6371) AS max_latitude,
       longitude - degrees(asin(30 / 6371) / cos(radians(latitude))) AS min_longitude,
       longitude + degrees(asin(30 / 6371) / cos(radians(latitude))) AS max_longitude
FROM ({PROPERTY_ROWS}) WHERE abs(latitude) <= 89 AND longitude IS NOT NULL
"""

_CANDIDATES = f"""
WITH vertices AS MATERIALIZED ({COASTLINE_VERTICES})
SELECT accommodation_code, v.*,
       2 * 6371 * asin(sqrt(
           sin(radians(v.latitude - p.latitude) / 2) ^ 2
           + cos(radians(p.latitude)) * cos(radians(v.latitude)) * sin(radians(v.longitude - p.longitude) / 2) ^ 2
       )) AS km
FROM ({_BOXES}) p JOIN vertices v
  ON v.latitude BETWEEN min_latitude AND max_latitude AND v.longitude BETWEEN min_longitude AND max_longitude
"""

NEAREST_COAST = f"""
WITH nearest AS (
    SELECT * FROM ({_CANDIDATES})
    QUALIFY row_number() OVER (PARTITION BY accommodation_code ORDER BY km, longitude, latitude) = 1)
SELECT accommodation_code, (km IS NOT NULL)::INT AS if_near_coast, km AS distance_from_coast,
       nearest.longitude AS nearest_coastal_longitude, nearest.latitude AS nearest_coastal_latitude
FROM accommodations LEFT JOIN nearest USING (accommodation_code)
"""

COAST_POINTS_IN_RANGE = f"""
SELECT accommodation_code, min_latitude, max_latitude, min_longitude, max_longitude,
       count(shape_id) AS n_points, count(DISTINCT shape_id) AS n_shapes
FROM accommodations LEFT JOIN ({_BOXES}) USING (accommodation_code) LEFT JOIN ({_CANDIDATES}) USING (accommodation_code)
GROUP BY ALL
"""

PROPERTY_COAST_POINTS = f"SELECT * EXCLUDE (km), km AS distance_km FROM ({_CANDIDATES})"

PROPERTY_FEATURE_TABLE = f"""
SELECT accommodation_code, row_no, country, accommodation_type, number_of_persons, bedroom_count, bathroom_count,
       has_wifi, has_pool, has_private_pool, has_shared_pool, latitude, longitude, price,
       total2017, total2018, total2019, max_total, weeks_in_2019,
       elevation, if_near_coast, distance_from_coast, nearest_coastal_longitude, nearest_coastal_latitude
FROM ({PROPERTY_ROWS})
LEFT JOIN ({NEWEST_ELEVATIONS}) USING (accommodation_code) JOIN ({NEAREST_COAST}) USING (accommodation_code)
"""

GRID_ELEVATION_LOOKUP = f"""
WITH cells AS (
    SELECT accommodation_code, abs(latitude) <= 90 AND abs(longitude) <= 180 AS located,
           CASE WHEN located THEN floor(latitude * 1200 + 0.5)::INT END AS lat_idx,
           CASE WHEN located THEN floor(longitude * 1200 + 0.5)::INT END AS lon_idx
    FROM ({PROPERTY_ROWS}))
SELECT accommodation_code, cells.lat_idx, cells.lon_idx, grid.lat_idx IS NOT NULL AS in_grid, elevation
FROM cells LEFT JOIN (SELECT DISTINCT * FROM ({nan_to_null_sql("elevation_grid")})) grid
  ON grid.lat_idx = cells.lat_idx AND grid.lon_idx = cells.lon_idx
"""

ELEVATION_LOOKUP_STATUS = f"""
SELECT string_split(accommodation_code, '-')[1] AS country, accommodation_code,
       CASE WHEN count(request_id) = 0 THEN 'never_asked'
            WHEN count(elevation) = 0 THEN 'failed' ELSE 'done' END AS status,
       count(request_id) AS n_requests, count(request_id) - count(elevation) AS n_failed,
       max(requested_at) AS last_requested_at
FROM (SELECT accommodation_code FROM accommodations) LEFT JOIN ({PARSED_REPLIES}) USING (accommodation_code)
WHERE country NOT IN ('IT', 'AT', 'BE', 'BQ', 'CH', 'CW', 'CZ', 'DE', 'DK', 'ES')
GROUP BY 1, 2
"""
