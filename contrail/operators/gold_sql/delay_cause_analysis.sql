-- Carrier x month breakdown of late arrivals (operated, more than 15 minutes
-- late) by delay cause. Controllable: carrier and late aircraft; uncontrollable:
-- weather, NAS and security.
WITH late AS (
  SELECT *
  FROM {clean}
  WHERE cancelled = 0 AND diverted = 0 AND arrdelay > 15
),
totals AS (
  SELECT
    CAST(year AS INT) AS year,
    CAST(month AS INT) AS month,
    reporting_airline,
    COUNT(*) AS total_delayed_flights,
    ROUND(AVG(carrierdelay), 2) AS avg_carrier_delay_min,
    ROUND(AVG(weatherdelay), 2) AS avg_weather_delay_min,
    ROUND(AVG(nasdelay), 2) AS avg_nas_delay_min,
    ROUND(AVG(securitydelay), 2) AS avg_security_delay_min,
    ROUND(AVG(lateaircraftdelay), 2) AS avg_late_aircraft_delay_min,
    SUM(COALESCE(carrierdelay, 0)) AS carrier_min,
    SUM(COALESCE(weatherdelay, 0)) AS weather_min,
    SUM(COALESCE(nasdelay, 0)) AS nas_min,
    SUM(COALESCE(securitydelay, 0)) AS security_min,
    SUM(COALESCE(lateaircraftdelay, 0)) AS late_aircraft_min,
    COUNT_IF(carrierdelay > 0) AS flights_carrier_delay,
    COUNT_IF(weatherdelay > 0) AS flights_weather_delay,
    COUNT_IF(nasdelay > 0) AS flights_nas_delay,
    COUNT_IF(securitydelay > 0) AS flights_security_delay,
    COUNT_IF(lateaircraftdelay > 0) AS flights_late_aircraft_delay
  FROM late
  GROUP BY 1, 2, 3
)
SELECT
  year, month, reporting_airline, total_delayed_flights,
  avg_carrier_delay_min, avg_weather_delay_min, avg_nas_delay_min,
  avg_security_delay_min, avg_late_aircraft_delay_min,
  ROUND(carrier_min, 0) AS total_carrier_delay_min,
  ROUND(weather_min, 0) AS total_weather_delay_min,
  ROUND(nas_min, 0) AS total_nas_delay_min,
  ROUND(security_min, 0) AS total_security_delay_min,
  ROUND(late_aircraft_min, 0) AS total_late_aircraft_delay_min,
  flights_carrier_delay, flights_weather_delay, flights_nas_delay,
  flights_security_delay, flights_late_aircraft_delay,
  ROUND(carrier_min + late_aircraft_min, 0) AS total_controllable_delay_min,
  ROUND(weather_min + nas_min + security_min, 0) AS total_uncontrollable_delay_min,
  CASE WHEN carrier_min + weather_min + nas_min + security_min + late_aircraft_min <> 0 THEN
    ROUND(100.0 * (carrier_min + late_aircraft_min)
          / (carrier_min + weather_min + nas_min + security_min + late_aircraft_min), 2)
  END AS controllable_delay_pct
FROM totals
