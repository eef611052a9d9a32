-- Points whose PM2.5 exceeds the sensor's previous point by more than 50.
WITH pts AS (
  SELECT SensorId, timestamp, avg(Readings['PM2_5']) AS pm
  FROM enriched_archive
  WHERE SensorType = 'air_quality' AND timestamp IS NOT NULL
    AND Readings['PM2_5'] IS NOT NULL AND NOT isnan(Readings['PM2_5'])
  GROUP BY SensorId, timestamp
),
lagged AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY SensorId ORDER BY timestamp) AS prev_timestamp,
            lag(pm) OVER (PARTITION BY SensorId ORDER BY timestamp) AS prev_pm
  FROM pts
)
SELECT SensorId, timestamp, prev_timestamp, prev_pm AS prev_PM2_5, pm AS PM2_5, pm - prev_pm AS jump
FROM lagged WHERE pm - prev_pm > 50
