-- Stored event times as millisecond ISO text in UTC with a trailing Z.
SELECT SensorId, timestamp,
       strftime(timezone('UTC', timestamp), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS time_text
FROM enriched_archive
