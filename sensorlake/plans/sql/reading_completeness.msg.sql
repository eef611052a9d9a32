, expected(SensorType, reading) AS (
  VALUES ('weather', 'humidity'), ('weather', 'precipitation'), ('weather', 'pressure'),
         ('weather', 'temperature'), ('weather', 'wind_direction'), ('weather', 'wind_speed'),
         ('air_quality', 'CO'), ('air_quality', 'NO2'), ('air_quality', 'PM10'),
         ('air_quality', 'PM2_5'), ('air_quality', 'ozone')
),
counted AS (
  SELECT x.SensorType, x.reading, count(e.rid) AS messages,
         count(e.rid) FILTER (WHERE (e.Readings[x.reading] IS NOT NULL AND NOT isnan(e.Readings[x.reading]))
                                    OR e.TextReadings[x.reading] IS NOT NULL) AS present
  FROM expected x LEFT JOIN enriched e ON e.SensorType = x.SensorType
  GROUP BY x.SensorType, x.reading
)
SELECT SensorType, reading, messages, present, messages - present AS missing,
       CASE WHEN messages > 0 THEN present / messages END AS completeness
FROM counted
