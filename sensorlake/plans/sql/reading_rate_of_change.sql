-- Temperature change per minute between consecutive points of each weather sensor.
WITH pts AS (
  SELECT SensorId, timestamp, avg(Readings['temperature']) AS temperature
  FROM enriched_archive
  WHERE SensorType = 'weather' AND timestamp IS NOT NULL
    AND Readings['temperature'] IS NOT NULL AND NOT isnan(Readings['temperature'])
  GROUP BY SensorId, timestamp
),
lagged AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY SensorId ORDER BY timestamp) AS prev_timestamp,
            lag(temperature) OVER (PARTITION BY SensorId ORDER BY timestamp) AS prev_temperature
  FROM pts
)
SELECT SensorId, timestamp, temperature, prev_timestamp, prev_temperature,
       (temperature - prev_temperature)
         / ((epoch_us(timestamp) - epoch_us(prev_timestamp)) / 60000000.0) AS rate_per_minute
FROM lagged
