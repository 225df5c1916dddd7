-- Carrier x month punctuality scorecard over clean Silver rows.
-- operated (op): not cancelled and not diverted; nc: not cancelled (diverted included).
-- Percentages are 100 * a / b rounded half-up to 2 places, NULL when b is 0.
WITH flights AS (
  SELECT
    year, month, reporting_airline, arrdelay, depdelay, taxiout, taxiin, airtime, distance,
    cancelled = 1 AS is_cancelled,
    diverted = 1 AS is_diverted,
    cancelled = 0 AND diverted = 0 AS op,
    cancelled = 0 AS nc
  FROM {clean}
),
counts AS (
  SELECT
    CAST(year AS INT) AS year,
    CAST(month AS INT) AS month,
    reporting_airline,
    COUNT(*) AS total_flights,
    COUNT_IF(op) AS operated_flights,
    COUNT_IF(is_cancelled) AS cancelled_flights,
    COUNT_IF(is_diverted) AS diverted_flights,
    COUNT_IF(op AND arrdelay <= 15) AS on_time_flights,
    ROUND(AVG(CASE WHEN nc THEN depdelay END), 2) AS avg_dep_delay_min,
    ROUND(AVG(CASE WHEN nc THEN arrdelay END), 2) AS avg_arr_delay_min,
    PERCENTILE_DISC(0.5) WITHIN GROUP (ORDER BY CASE WHEN op THEN arrdelay END) AS p50,
    PERCENTILE_DISC(0.9) WITHIN GROUP (ORDER BY CASE WHEN op THEN arrdelay END) AS p90,
    COUNT_IF(op AND arrdelay <= 0) AS flights_early_or_ontime,
    COUNT_IF(op AND arrdelay > 0 AND arrdelay <= 15) AS flights_delayed_1_to_15,
    COUNT_IF(op AND arrdelay > 15 AND arrdelay <= 60) AS flights_delayed_16_to_60,
    COUNT_IF(op AND arrdelay > 60 AND arrdelay <= 120) AS flights_delayed_61_to_120,
    COUNT_IF(op AND arrdelay > 120) AS flights_delayed_over_120,
    ROUND(AVG(CASE WHEN nc THEN taxiout END), 2) AS avg_taxi_out_min,
    ROUND(AVG(CASE WHEN nc THEN taxiin END), 2) AS avg_taxi_in_min,
    ROUND(AVG(CASE WHEN nc THEN airtime END), 2) AS avg_airtime_min,
    ROUND(AVG(CASE WHEN nc THEN distance END), 2) AS avg_distance_miles,
    ROUND(COALESCE(SUM(CASE WHEN nc THEN distance END), 0), 0) AS total_miles_flown,
    COUNT_IF(op AND distance < 500) AS operated_short_haul,
    COUNT_IF(op AND distance >= 500 AND distance < 1500) AS operated_medium_haul,
    COUNT_IF(op AND distance >= 1500) AS operated_long_haul,
    COUNT_IF(op AND distance < 500 AND arrdelay <= 15) AS on_time_short_haul,
    COUNT_IF(op AND distance >= 500 AND distance < 1500 AND arrdelay <= 15) AS on_time_medium_haul,
    COUNT_IF(op AND distance >= 1500 AND arrdelay <= 15) AS on_time_long_haul
  FROM flights
  GROUP BY 1, 2, 3
)
SELECT
  year, month, reporting_airline,
  total_flights, operated_flights, cancelled_flights, diverted_flights, on_time_flights,
  CAST(ROUND(TRY_DIVIDE(100.0 * on_time_flights, operated_flights), 2) AS DOUBLE) AS on_time_pct,
  CAST(ROUND(TRY_DIVIDE(100.0 * cancelled_flights, total_flights), 2) AS DOUBLE) AS cancellation_rate,
  CAST(ROUND(TRY_DIVIDE(100.0 * operated_flights, total_flights), 2) AS DOUBLE) AS completion_factor,
  avg_dep_delay_min, avg_arr_delay_min,
  ROUND(p50, 2) AS p50_arr_delay_min,
  ROUND(p90, 2) AS p90_arr_delay_min,
  flights_early_or_ontime, flights_delayed_1_to_15, flights_delayed_16_to_60,
  flights_delayed_61_to_120, flights_delayed_over_120,
  avg_taxi_out_min, avg_taxi_in_min, avg_airtime_min, avg_distance_miles,
  CAST(total_miles_flown AS DOUBLE) AS total_miles_flown,
  operated_short_haul, operated_medium_haul, operated_long_haul,
  CAST(ROUND(TRY_DIVIDE(100.0 * on_time_short_haul, operated_short_haul), 2) AS DOUBLE) AS otp_short_haul,
  CAST(ROUND(TRY_DIVIDE(100.0 * on_time_medium_haul, operated_medium_haul), 2) AS DOUBLE) AS otp_medium_haul,
  CAST(ROUND(TRY_DIVIDE(100.0 * on_time_long_haul, operated_long_haul), 2) AS DOUBLE) AS otp_long_haul
FROM counts
