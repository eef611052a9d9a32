, located AS (
  SELECT "partition", "offset", arrival, event_time, SensorId, Readings, TextReadings,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched
  WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND SensorType IN ('air_quality', 'weather')
),
known AS (
  SELECT * EXCLUDE (e), e.key AS reading, e.value AS value, NULL::VARCHAR AS text_value
  FROM (SELECT * EXCLUDE (Readings, TextReadings), unnest(map_entries(Readings)) AS e FROM located)
  WHERE e.value IS NOT NULL AND NOT isnan(e.value)
  UNION ALL
  SELECT * EXCLUDE (e), e.key, NULL, e.value
  FROM (SELECT * EXCLUDE (Readings, TextReadings), unnest(map_entries(TextReadings)) AS e FROM located)
  WHERE e.value IS NOT NULL
)
SELECT DISTINCT ON (lat, lon, reading) lat, lon, reading, value, text_value, event_time AS measured, SensorId
FROM known
ORDER BY lat, lon, reading, event_time DESC, arrival DESC, "partition" DESC, "offset" DESC
