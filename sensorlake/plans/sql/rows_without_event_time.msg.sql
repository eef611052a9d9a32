SELECT "partition", "offset", SensorId, SensorType, Timestamp AS raw_time FROM timed WHERE event_time IS NULL
