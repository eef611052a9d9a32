, counts AS (SELECT SensorId, count(*) AS messages FROM decoded GROUP BY SensorId)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, SensorId) AS INTEGER) AS rank, SensorId, messages
FROM counts ORDER BY messages DESC, SensorId LIMIT 10
