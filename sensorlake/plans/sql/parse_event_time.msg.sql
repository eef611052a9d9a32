SELECT "partition", "offset", Timestamp AS raw_time, event_time FROM timed
