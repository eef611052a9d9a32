-- Missing wind speed filled from the sensor's latest strictly earlier usable value.
WITH rows AS (
  SELECT SensorId, timestamp,
         CASE WHEN NOT isnan(Readings['wind_speed']) THEN Readings['wind_speed'] END AS ws
  FROM enriched_archive
  WHERE SensorType = 'weather' AND timestamp IS NOT NULL
),
usable AS (
  SELECT SensorId, timestamp, max(ws) AS ws FROM rows WHERE ws IS NOT NULL GROUP BY 1, 2
)
SELECT r.SensorId, r.timestamp,
       coalesce(r.ws, u.ws) AS wind_speed_filled,
       r.ws IS NULL AND u.ws IS NOT NULL AS imputed
FROM rows r ASOF LEFT JOIN usable u ON r.SensorId = u.SensorId AND r.timestamp > u.timestamp
