-- Airport x direction x day. Every flight is counted twice: as a Departure at its
-- origin (departure delay, taxi-out) and as an Arrival at its destination
-- (arrival delay, taxi-in), both on the flight's own date. The two rows come
-- from one scan through a generator instead of a union of two scans.
WITH legs AS (
  SELECT
    CAST(year AS INT) AS year,
    CAST(month AS INT) AS month,
    CAST(dayofmonth AS INT) AS day_of_month,
    flightdate AS flight_date,
    CASE dayofweek
      WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
      WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
      WHEN 7 THEN 'Sunday' ELSE 'Unknown'
    END AS day_of_week_name,
    CASE WHEN dayofweek IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS is_weekend,
    reporting_airline, cancelled, diverted,
    STACK(2,
      'Departure', origin, COALESCE(origincityname, origin), COALESCE(originstatename, ''), dest, depdelay, taxiout,
      'Arrival', dest, COALESCE(destcityname, dest), COALESCE(deststatename, ''), origin, arrdelay, taxiin
    ) AS (direction, airport, airport_city, airport_state, peer, delay, taxi)
  FROM {clean}
)
SELECT
  year, month, day_of_month, flight_date, day_of_week_name, is_weekend,
  airport, airport_city, airport_state, direction,
  COUNT(*) AS total_flights,
  COUNT_IF(cancelled = 0 AND diverted = 0) AS operated_flights,
  COUNT_IF(cancelled = 1) AS cancelled_flights,
  CAST(ROUND(TRY_DIVIDE(100.0 * COUNT_IF(cancelled = 0 AND diverted = 0 AND delay <= 15),
                        COUNT_IF(cancelled = 0 AND diverted = 0)), 2) AS DOUBLE) AS on_time_pct,
  ROUND(AVG(CASE WHEN cancelled = 0 THEN delay END), 2) AS avg_delay_min,
  ROUND(AVG(CASE WHEN cancelled = 0 THEN taxi END), 2) AS avg_taxi_min,
  -- Both sets are bounded (carriers, airports), so collecting them avoids the
  -- row expansion two COUNT(DISTINCT) would cost.
  CAST(SIZE(COLLECT_SET(reporting_airline)) AS BIGINT) AS num_carriers,
  CAST(SIZE(COLLECT_SET(peer)) AS BIGINT) AS num_connected_airports
FROM legs
GROUP BY year, month, day_of_month, flight_date, day_of_week_name, is_weekend,
         airport, airport_city, airport_state, direction
