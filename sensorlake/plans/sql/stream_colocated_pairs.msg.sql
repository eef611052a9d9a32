, final_watermark AS (
  SELECT min(m) - INTERVAL 10 SECOND AS wm FROM (
    SELECT SensorType, max(event_time) AS m FROM enriched
    WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND SensorType IN ('air_quality', 'weather')
    GROUP BY SensorType)
),
counts AS (
  SELECT s, lat, lon, count(*) FILTER (WHERE SensorType = 'air_quality') AS air_rows,
         count(*) FILTER (WHERE SensorType = 'weather') AS weather_rows
  FROM windowed GROUP BY s, lat, lon
)
SELECT struct_pack("start" := s, "end" := s + INTERVAL 2 MINUTE) AS window, lat, lon, air_rows, weather_rows,
       air_rows * weather_rows AS pairs
FROM counts
WHERE air_rows > 0 AND weather_rows > 0 AND s + INTERVAL 2 MINUTE <= (SELECT wm FROM final_watermark)
