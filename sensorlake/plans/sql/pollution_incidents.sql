WITH points AS (
  SELECT SensorId, p.pollutant, timestamp, max(p.value) AS value, any_value(p.above) AS above
  FROM (SELECT SensorId, timestamp, unnest([
          {'pollutant': 'PM2_5', 'value': Readings['PM2_5'], 'above': 120},
          {'pollutant': 'PM10', 'value': Readings['PM10'], 'above': 350},
          {'pollutant': 'ozone', 'value': Readings['ozone'], 'above': 175},
          {'pollutant': 'CO', 'value': Readings['CO'], 'above': 35},
          {'pollutant': 'NO2', 'value': Readings['NO2'], 'above': 100}]) AS p
        FROM enriched_archive WHERE SensorType = 'air_quality' AND timestamp IS NOT NULL)
  WHERE p.value IS NOT NULL AND NOT isnan(p.value)
  GROUP BY ALL
),
runs AS (
  SELECT *, count(*) FILTER (WHERE value <= above) OVER (PARTITION BY SensorId, pollutant ORDER BY timestamp) AS run FROM points
)
SELECT SensorId, pollutant, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS readings, max(value) AS peak
FROM runs WHERE value > above
GROUP BY SensorId, pollutant, run
