SELECT "partition", "offset", SensorId, moderates, dangerous FROM scored WHERE SensorType = 'air_quality'
