-- The carrier scorecard with month-over-month and year-over-year changes and
-- within-month ranks. "Previous" is the carrier's previous stored row and "a
-- year back" twelve rows back, whatever gaps lie between.
WITH lagged AS (
  SELECT
    k.*,
    LAG(on_time_pct, 1) OVER carrier_series AS prev_month_otp,
    LAG(cancellation_rate, 1) OVER carrier_series AS prev_cancellation_rate,
    LAG(avg_arr_delay_min, 1) OVER carrier_series AS prev_avg_arr_delay_min,
    LAG(total_flights, 1) OVER carrier_series AS prev_total_flights,
    LAG(on_time_pct, 12) OVER carrier_series AS yoy_otp
  FROM {airline_monthly_kpi} k
  WINDOW carrier_series AS (PARTITION BY reporting_airline ORDER BY year, month)
),
changes AS (
  SELECT
    *,
    ROUND(on_time_pct - prev_month_otp, 2) AS mom_otp_change,
    ROUND(cancellation_rate - prev_cancellation_rate, 2) AS mom_cancel_rate_change,
    ROUND(avg_arr_delay_min - prev_avg_arr_delay_min, 2) AS mom_arr_delay_change,
    CAST(ROUND(TRY_DIVIDE(100.0 * (total_flights - prev_total_flights), prev_total_flights), 2) AS DOUBLE)
      AS mom_volume_change_pct,
    ROUND(on_time_pct - yoy_otp, 2) AS yoy_otp_change
  FROM lagged
)
SELECT
  year, month, reporting_airline,
  total_flights, operated_flights, cancelled_flights, diverted_flights, on_time_flights,
  on_time_pct, cancellation_rate, completion_factor,
  avg_dep_delay_min, avg_arr_delay_min, p50_arr_delay_min, p90_arr_delay_min,
  flights_early_or_ontime, flights_delayed_1_to_15, flights_delayed_16_to_60,
  flights_delayed_61_to_120, flights_delayed_over_120,
  avg_taxi_out_min, avg_taxi_in_min, avg_airtime_min, avg_distance_miles, total_miles_flown,
  operated_short_haul, operated_medium_haul, operated_long_haul,
  otp_short_haul, otp_medium_haul, otp_long_haul,
  prev_month_otp, mom_otp_change, mom_cancel_rate_change, mom_arr_delay_change,
  mom_volume_change_pct, yoy_otp, yoy_otp_change,
  RANK() OVER (PARTITION BY year, month ORDER BY on_time_pct DESC NULLS LAST) AS otp_rank,
  RANK() OVER (PARTITION BY year, month ORDER BY cancellation_rate ASC NULLS FIRST) AS cancellation_rank,
  RANK() OVER (PARTITION BY year, month ORDER BY total_flights DESC) AS volume_rank,
  CASE
    WHEN mom_otp_change > 1 THEN 'Improving'
    WHEN mom_otp_change < -1 THEN 'Declining'
    ELSE 'Stable'
  END AS otp_trend_direction
FROM changes
