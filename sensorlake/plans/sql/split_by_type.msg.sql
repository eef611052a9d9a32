SELECT CASE WHEN SensorType = 'air_quality' THEN 'air' ELSE 'weather' END AS side, "partition", "offset", SensorId,
       event_time AS "timestamp", latitude, longitude,
       CASE WHEN SensorType = 'air_quality' THEN CAST(CO AS DOUBLE) ELSE temperature END AS measure
FROM enriched WHERE SensorType IN ('air_quality', 'weather')
