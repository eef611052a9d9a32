SELECT event_time AS "timestamp", SensorId, SensorType, Readings, Location, Status, temperature,
       CAST(ints[1] AS INTEGER) AS humidity, wind_speed, CAST(ints[2] AS INTEGER) AS CO, CAST(ints[3] AS INTEGER) AS NO2,
       CAST(ints[4] AS INTEGER) AS PM10, CAST(ints[5] AS INTEGER) AS PM2_5, CAST(ints[6] AS INTEGER) AS ozone,
       latitude, longitude
FROM strict_enriched
