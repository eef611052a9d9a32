, final_watermark AS (
  SELECT min(m) - INTERVAL 10 SECOND AS wm FROM (
    SELECT SensorType, max(event_time) AS m FROM enriched
    WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND SensorType IN ('air_quality', 'weather')
    GROUP BY SensorType)
)
SELECT struct_pack("start" := a.s, "end" := a.s + INTERVAL 2 MINUTE) AS window, a.lat, a.lon,
       avg(a.CO) AS avg_CO, avg(w.temperature) AS avg_temperature
FROM windowed a JOIN windowed w ON a.s = w.s AND a.lat = w.lat AND a.lon = w.lon
WHERE a.SensorType = 'air_quality' AND w.SensorType = 'weather'
  AND a.s + INTERVAL 2 MINUTE <= (SELECT wm FROM final_watermark)
GROUP BY a.s, a.lat, a.lon
