SELECT "partition", "offset", SensorId, computed_status AS status FROM labelled WHERE SensorType = 'air_quality'
