SELECT "partition", "offset", Timestamp, SensorId, SensorType, Readings, Location, Status, TextReadings
FROM decoded
