-- Carrier x scheduled departure hour block x month. The hour is the block's
-- first two characters when they are digits; anything else is off-peak.
WITH blocks AS (
  SELECT
    *,
    CASE WHEN SUBSTRING(deptimeblk, 1, 2) RLIKE '^[0-9]+$'
         THEN CAST(SUBSTRING(deptimeblk, 1, 2) AS INT) END AS dep_hour,
    cancelled = 0 AND diverted = 0 AS op,
    cancelled = 0 AS nc
  FROM {clean}
  WHERE deptimeblk IS NOT NULL AND deptimeblk <> ''
)
SELECT
  CAST(year AS INT) AS year,
  CAST(month AS INT) AS month,
  reporting_airline,
  deptimeblk AS dep_time_block,
  dep_hour,
  CASE
    WHEN dep_hour BETWEEN 6 AND 9 THEN 'Morning Peak (6-9)'
    WHEN dep_hour BETWEEN 10 AND 14 THEN 'Midday (10-14)'
    WHEN dep_hour BETWEEN 15 AND 19 THEN 'Evening Peak (15-19)'
    ELSE 'Off-Peak (20-5)'
  END AS time_period,
  COUNT(*) AS total_flights,
  COUNT_IF(op) AS operated_flights,
  CAST(ROUND(TRY_DIVIDE(100.0 * COUNT_IF(op AND arrdelay <= 15), COUNT_IF(op)), 2) AS DOUBLE) AS on_time_pct,
  ROUND(AVG(CASE WHEN nc THEN depdelay END), 2) AS avg_dep_delay_min,
  ROUND(AVG(CASE WHEN nc THEN arrdelay END), 2) AS avg_arr_delay_min,
  ROUND(AVG(CASE WHEN nc THEN taxiout END), 2) AS avg_taxi_out_min,
  CAST(ROUND(TRY_DIVIDE(100.0 * COUNT_IF(cancelled = 1), COUNT(*)), 2) AS DOUBLE) AS cancellation_rate
FROM blocks
GROUP BY 1, 2, 3, 4, 5
