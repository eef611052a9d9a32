-- Silences of more than ten minutes between consecutive timed readings of each sensor.
WITH times AS (SELECT DISTINCT SensorId, timestamp FROM enriched_archive WHERE timestamp IS NOT NULL),
lagged AS (
  SELECT SensorId, timestamp, lag(timestamp) OVER (PARTITION BY SensorId ORDER BY timestamp) AS prev
  FROM times
)
SELECT SensorId, prev AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM lagged
WHERE (epoch_us(timestamp) - epoch_us(prev)) / 60000000.0 > 10
