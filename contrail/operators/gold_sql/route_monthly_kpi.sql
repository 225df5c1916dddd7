-- Directed route x carrier x month, grouped with the raw city and state labels,
-- so two spellings of one airport give two rows.
WITH flights AS (
  SELECT *, cancelled = 0 AND diverted = 0 AS op, cancelled = 0 AS nc
  FROM {clean}
),
groups AS (
  SELECT
    CAST(year AS INT) AS year,
    CAST(month AS INT) AS month,
    origin, origincityname, originstatename,
    dest, destcityname, deststatename,
    reporting_airline,
    AVG(distance) AS raw_avg_distance,
    COUNT(*) AS total_flights,
    COUNT_IF(op) AS operated_flights,
    COUNT_IF(cancelled = 1) AS cancelled_flights,
    COUNT_IF(op AND arrdelay <= 15) AS on_time_flights,
    ROUND(AVG(CASE WHEN nc THEN depdelay END), 2) AS avg_dep_delay_min,
    ROUND(AVG(CASE WHEN nc THEN arrdelay END), 2) AS avg_arr_delay_min,
    PERCENTILE_DISC(0.9) WITHIN GROUP (ORDER BY CASE WHEN op THEN arrdelay END) AS p90,
    ROUND(AVG(CASE WHEN nc THEN airtime END), 2) AS avg_airtime_min,
    ROUND(AVG(CASE WHEN nc THEN distance END), 2) AS avg_distance_miles
  FROM flights
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
)
SELECT
  year, month,
  origin,
  COALESCE(origincityname, origin) AS origin_city,
  COALESCE(originstatename, '') AS origin_state,
  dest,
  COALESCE(destcityname, dest) AS dest_city,
  COALESCE(deststatename, '') AS dest_state,
  CONCAT(origin, '-', dest) AS route,
  reporting_airline,
  CASE
    WHEN raw_avg_distance < 500 THEN 'Short-haul (<500 mi)'
    WHEN raw_avg_distance < 1500 THEN 'Medium-haul (500-1500 mi)'
    ELSE 'Long-haul (>1500 mi)'
  END AS distance_group,
  total_flights, operated_flights,
  CAST(ROUND(TRY_DIVIDE(100.0 * on_time_flights, operated_flights), 2) AS DOUBLE) AS on_time_pct,
  CAST(ROUND(TRY_DIVIDE(100.0 * cancelled_flights, total_flights), 2) AS DOUBLE) AS cancellation_rate,
  avg_dep_delay_min, avg_arr_delay_min,
  ROUND(p90, 2) AS p90_arr_delay_min,
  avg_airtime_min, avg_distance_miles
FROM groups
