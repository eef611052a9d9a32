SELECT struct_pack("start" := a.s, "end" := a.s + INTERVAL 2 MINUTE) AS window, a.lat, a.lon,
       avg(a.CO) AS avg_CO, avg(w.temperature) AS avg_temperature
FROM windowed a JOIN windowed w ON a.s = w.s AND a.lat = w.lat AND a.lon = w.lon
WHERE a.SensorType = 'air_quality' AND w.SensorType = 'weather'
GROUP BY a.s, a.lat, a.lon
