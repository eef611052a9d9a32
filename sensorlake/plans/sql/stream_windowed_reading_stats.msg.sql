, names(SensorType, reading) AS (
  VALUES ('weather', 'humidity'), ('weather', 'precipitation'), ('weather', 'pressure'),
         ('weather', 'temperature'), ('weather', 'wind_speed'),
         ('air_quality', 'CO'), ('air_quality', 'NO2'), ('air_quality', 'PM10'),
         ('air_quality', 'PM2_5'), ('air_quality', 'ozone')
),
final_watermark AS (SELECT max(event_time) - INTERVAL 10 SECOND AS wm FROM enriched),
vals AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, e.event_time) AS window_start,
         CAST(round(CAST(CAST(e.latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(e.longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon,
         n.reading, e.Readings[n.reading] AS value
  FROM enriched e JOIN names n ON e.SensorType = n.SensorType
  WHERE e.event_time IS NOT NULL AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL
)
SELECT window_start, lat, lon, reading, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value
FROM vals
WHERE value IS NOT NULL AND NOT isnan(value) AND window_start + INTERVAL 5 MINUTE <= (SELECT wm FROM final_watermark)
GROUP BY window_start, lat, lon, reading
