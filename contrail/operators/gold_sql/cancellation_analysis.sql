-- Carrier x month cancellations by cancellation code. One scan aggregates every
-- (carrier, month, code); the carrier-month denominators are window sums over
-- that small aggregate. A NULL code is its own group.
WITH by_code AS (
  SELECT
    CAST(year AS INT) AS year,
    CAST(month AS INT) AS month,
    reporting_airline,
    cancellationcode,
    COUNT(*) AS flights,
    COUNT_IF(cancelled = 1) AS cancelled_flights
  FROM {clean}
  GROUP BY 1, 2, 3, 4
),
with_totals AS (
  SELECT
    *,
    SUM(flights) OVER carrier_month AS airline_total_flights,
    SUM(cancelled_flights) OVER carrier_month AS airline_total_cancelled
  FROM by_code
  WINDOW carrier_month AS (PARTITION BY year, month, reporting_airline)
)
SELECT
  year, month, reporting_airline,
  CASE cancellationcode
    WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
    WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security'
    ELSE 'Unknown'
  END AS cancellation_reason,
  cancellationcode AS cancellation_code,
  cancelled_flights,
  CAST(ROUND(TRY_DIVIDE(100.0 * cancelled_flights, airline_total_flights), 2) AS DOUBLE) AS cancellation_rate_pct,
  CAST(ROUND(TRY_DIVIDE(100.0 * cancelled_flights, airline_total_cancelled), 2) AS DOUBLE) AS reason_share_pct,
  CAST(airline_total_flights AS BIGINT) AS airline_total_flights,
  CAST(airline_total_cancelled AS BIGINT) AS airline_total_cancelled
FROM with_totals
WHERE cancelled_flights > 0
