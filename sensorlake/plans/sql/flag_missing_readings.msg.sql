SELECT "partition", "offset", SensorId, has_missing FROM enriched
