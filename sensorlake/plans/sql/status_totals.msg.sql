SELECT SensorType, computed_status AS status, count(*) AS messages
FROM labelled WHERE SensorType IN ('air_quality', 'weather') GROUP BY 1, 2
