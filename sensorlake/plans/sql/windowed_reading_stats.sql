-- Count, min, max and mean of every usable reading per site and 5-minute tumbling window.
WITH names(SensorType, reading) AS (
  VALUES ('weather', 'humidity'), ('weather', 'precipitation'), ('weather', 'pressure'),
         ('weather', 'temperature'), ('weather', 'wind_speed'),
         ('air_quality', 'CO'), ('air_quality', 'NO2'), ('air_quality', 'PM10'),
         ('air_quality', 'PM2_5'), ('air_quality', 'ozone')
),
base AS (
  SELECT timestamp, SensorType, Readings,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
  WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
vals AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, lat, lon, n.reading,
         b.Readings[n.reading] AS value
  FROM base b JOIN names n ON b.SensorType = n.SensorType
)
SELECT window_start, lat, lon, reading, count(*) AS n, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS avg_value
FROM vals
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY window_start, lat, lon, reading
