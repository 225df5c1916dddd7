-- Directed route x month across carriers, with the number of carriers and the
-- largest carrier's share. Carrier volumes are counted per (year, month, origin,
-- dest) without the labels, so a route split by two spellings can exceed 100 %.
-- They are pre-aggregated per carrier instead of windowed over every flight.
WITH flights AS (
  SELECT *, cancelled = 0 AND diverted = 0 AS op, cancelled = 0 AS nc
  FROM {clean}
),
carrier_volume AS (
  SELECT year, month, origin, dest, reporting_airline, COUNT(*) AS flights
  FROM {clean}
  GROUP BY year, month, origin, dest, reporting_airline
),
top_carrier AS (
  SELECT year, month, origin, dest, MAX(flights) AS top_carrier_flights
  FROM carrier_volume
  GROUP BY year, month, origin, dest
),
groups AS (
  SELECT
    year, month,
    origin, origincityname, originstatename,
    dest, destcityname, deststatename,
    AVG(distance) AS raw_avg_distance,
    COUNT(*) AS total_flights,
    COUNT_IF(op) AS operated_flights,
    COUNT_IF(cancelled = 1) AS cancelled_flights,
    COUNT_IF(op AND arrdelay <= 15) AS on_time_flights,
    ROUND(AVG(CASE WHEN nc THEN depdelay END), 2) AS avg_dep_delay_min,
    ROUND(AVG(CASE WHEN nc THEN arrdelay END), 2) AS avg_arr_delay_min,
    PERCENTILE_DISC(0.9) WITHIN GROUP (ORDER BY CASE WHEN op THEN arrdelay END) AS p90,
    ROUND(AVG(CASE WHEN nc THEN airtime END), 2) AS avg_airtime_min,
    ROUND(AVG(CASE WHEN nc THEN distance END), 2) AS avg_distance_miles,
    COUNT(DISTINCT reporting_airline) AS num_carriers
  FROM flights
  GROUP BY year, month, origin, origincityname, originstatename, dest, destcityname, deststatename
)
SELECT
  CAST(g.year AS INT) AS year,
  CAST(g.month AS INT) AS month,
  g.origin,
  COALESCE(g.origincityname, g.origin) AS origin_city,
  COALESCE(g.originstatename, '') AS origin_state,
  g.dest,
  COALESCE(g.destcityname, g.dest) AS dest_city,
  COALESCE(g.deststatename, '') AS dest_state,
  CONCAT(g.origin, '-', g.dest) AS route,
  CASE
    WHEN g.raw_avg_distance < 500 THEN 'Short-haul (<500 mi)'
    WHEN g.raw_avg_distance < 1500 THEN 'Medium-haul (500-1500 mi)'
    ELSE 'Long-haul (>1500 mi)'
  END AS distance_group,
  g.total_flights, g.operated_flights, g.cancelled_flights,
  CAST(ROUND(TRY_DIVIDE(100.0 * g.on_time_flights, g.operated_flights), 2) AS DOUBLE) AS on_time_pct,
  CAST(ROUND(TRY_DIVIDE(100.0 * g.cancelled_flights, g.total_flights), 2) AS DOUBLE) AS cancellation_rate,
  g.avg_dep_delay_min, g.avg_arr_delay_min,
  ROUND(g.p90, 2) AS p90_arr_delay_min,
  g.avg_airtime_min, g.avg_distance_miles,
  g.num_carriers,
  CAST(ROUND(TRY_DIVIDE(100.0 * t.top_carrier_flights, g.total_flights), 2) AS DOUBLE) AS top_carrier_market_share
FROM groups g
JOIN top_carrier t
  ON g.year <=> t.year AND g.month <=> t.month AND g.origin <=> t.origin AND g.dest <=> t.dest
