, counts AS (
  SELECT s, lat, lon, count(*) FILTER (WHERE SensorType = 'air_quality') AS air_rows,
         count(*) FILTER (WHERE SensorType = 'weather') AS weather_rows
  FROM windowed GROUP BY s, lat, lon
)
SELECT struct_pack("start" := s, "end" := s + INTERVAL 2 MINUTE) AS window, lat, lon, air_rows, weather_rows,
       air_rows * weather_rows AS pairs
FROM counts WHERE air_rows > 0 AND weather_rows > 0
