SELECT SensorId, count(*) AS messages, count(*) FILTER (WHERE computed_status = 'ERROR') AS errors,
       count(*) FILTER (WHERE computed_status = 'ERROR') / count(*) AS error_rate
FROM labelled WHERE SensorType IN ('air_quality', 'weather') GROUP BY SensorId
