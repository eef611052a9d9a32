SELECT "partition", "offset", SensorId, SensorType, Status AS sent_status, computed_status
FROM labelled WHERE SensorType IN ('air_quality', 'weather') AND Status IS DISTINCT FROM computed_status
