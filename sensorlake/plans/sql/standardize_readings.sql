-- z-score of every usable reading within its sensor type and reading name.
WITH names(SensorType, reading) AS (
  VALUES ('weather', 'humidity'), ('weather', 'precipitation'), ('weather', 'pressure'),
         ('weather', 'temperature'), ('weather', 'wind_speed'),
         ('air_quality', 'CO'), ('air_quality', 'NO2'), ('air_quality', 'PM10'),
         ('air_quality', 'PM2_5'), ('air_quality', 'ozone')
),
vals AS (
  SELECT e.SensorId, e.timestamp, e.SensorType, n.reading, e.Readings[n.reading] AS value
  FROM enriched_archive e JOIN names n ON e.SensorType = n.SensorType
),
usable AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value)),
stats AS (
  SELECT SensorType, reading, avg(value) AS m, stddev_samp(value) AS sd FROM usable GROUP BY 1, 2
)
SELECT u.SensorId, u.timestamp, u.SensorType, u.reading, u.value,
       CASE WHEN s.sd > 0 THEN (u.value - s.m) / s.sd END AS z
FROM usable u JOIN stats s ON u.SensorType = s.SensorType AND u.reading = s.reading
