SELECT SensorType, count(*) AS messages FROM decoded GROUP BY SensorType
