-- Each timed stored reading in the two 2-minute windows (sliding by 1 minute) containing it.
SELECT SensorId, SensorType, timestamp,
       struct_pack("start" := s, "end" := s + INTERVAL 2 MINUTE) AS window
FROM (
  SELECT SensorId, SensorType, timestamp,
         unnest([time_bucket(INTERVAL 1 MINUTE, timestamp) - INTERVAL 1 MINUTE,
                 time_bucket(INTERVAL 1 MINUTE, timestamp)]) AS s
  FROM enriched_archive
  WHERE timestamp IS NOT NULL
)
