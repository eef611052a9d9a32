WITH levels AS (
  SELECT SensorId, round(latitude, 4) AS lat, round(longitude, 4) AS lon, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour,
         avg(Readings['PM2_5']) AS level
  FROM enriched_archive
  WHERE SensorType = 'air_quality' AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND Readings['PM2_5'] IS NOT NULL AND NOT isnan(Readings['PM2_5'])
  GROUP BY ALL
),
peers AS (
  SELECT a.SensorId, a.lat, a.lon, a.hour, any_value(a.level) AS level, avg(b.level) AS peer
  FROM levels a JOIN levels b ON a.lat = b.lat AND a.lon = b.lon AND a.hour = b.hour AND a.SensorId <> b.SensorId
  GROUP BY ALL
)
SELECT SensorId, count(*) AS site_hours, avg(level - peer) AS bias FROM peers GROUP BY SensorId
