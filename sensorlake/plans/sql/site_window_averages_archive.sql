-- Join-then-average form: every (air, weather) pair sharing window and site, averaged.
WITH keyed AS (
  SELECT SensorType, CO, temperature,
         CASE WHEN isnan(latitude) THEN latitude
              ELSE CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS lat,
         CASE WHEN isnan(longitude) THEN longitude
              ELSE CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS lon,
         unnest([time_bucket(INTERVAL 1 MINUTE, timestamp) - INTERVAL 1 MINUTE,
                 time_bucket(INTERVAL 1 MINUTE, timestamp)]) AS s
  FROM enriched_archive
  WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND SensorType IN ('air_quality', 'weather')
)
SELECT struct_pack("start" := a.s, "end" := a.s + INTERVAL 2 MINUTE) AS window, a.lat, a.lon,
       avg(a.CO) AS avg_CO, avg(w.temperature) AS avg_temperature
FROM keyed a
JOIN keyed w ON a.s = w.s AND a.lat = w.lat AND a.lon = w.lon
WHERE a.SensorType = 'air_quality' AND w.SensorType = 'weather'
GROUP BY a.s, a.lat, a.lon
