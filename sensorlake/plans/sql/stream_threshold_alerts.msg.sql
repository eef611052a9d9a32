, limits(pollutant, high) AS (VALUES ('PM2_5', 120), ('PM10', 350), ('ozone', 175), ('CO', 35), ('NO2', 100))
SELECT e."partition", e."offset", e.SensorId, e.event_time AS "timestamp", e.latitude, e.longitude,
       l.pollutant, e.Readings[l.pollutant] AS value
FROM enriched e JOIN limits l ON TRUE
WHERE e.SensorType = 'air_quality' AND e.Readings[l.pollutant] > l.high AND NOT isnan(e.Readings[l.pollutant])
