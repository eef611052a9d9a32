SELECT "partition", "offset", Location['latitude'] AS latitude, Location['longitude'] AS longitude FROM decoded
