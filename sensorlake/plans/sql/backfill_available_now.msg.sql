SELECT event_time AS "timestamp", SensorId, SensorType, Readings, Location, Status, temperature, humidity,
       wind_speed, CO, NO2, PM10, PM2_5, ozone, latitude, longitude, TextReadings
FROM enriched
