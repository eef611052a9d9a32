, once AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM enriched
),
located AS (
  SELECT SensorId = 'air_quality_0007' AS gone, SensorType, CO, temperature,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon,
         unnest([time_bucket(INTERVAL 1 MINUTE, event_time) - INTERVAL 1 MINUTE,
                 time_bucket(INTERVAL 1 MINUTE, event_time)]) AS s
  FROM once
  WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND SensorType IN ('air_quality', 'weather')
),
sides AS (
  SELECT s, lat, lon,
         avg(CO) FILTER (WHERE SensorType = 'air_quality') AS old_co,
         avg(temperature) FILTER (WHERE SensorType = 'weather') AS old_t,
         avg(CO) FILTER (WHERE SensorType = 'air_quality' AND NOT gone) AS new_co,
         avg(temperature) FILTER (WHERE SensorType = 'weather' AND NOT gone) AS new_t,
         count(*) FILTER (WHERE SensorType = 'air_quality' AND NOT gone) > 0
           AND count(*) FILTER (WHERE SensorType = 'weather' AND NOT gone) > 0 AS stays
  FROM located GROUP BY s, lat, lon
  HAVING bool_or(gone) AND bool_or(SensorType = 'air_quality') AND bool_or(SensorType = 'weather')
)
SELECT {'start': s, 'end': s + INTERVAL 2 MINUTE} AS "window", lat, lon,
       CASE WHEN stays THEN 'revised' ELSE 'removed' END AS change,
       old_co AS "old_avg_CO", old_t AS old_avg_temperature,
       CASE WHEN stays THEN new_co END AS "avg_CO", CASE WHEN stays THEN new_t END AS avg_temperature
FROM sides
