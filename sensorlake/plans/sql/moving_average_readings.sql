-- Trailing 10-minute count and mean of usable PM2.5 per sensor (ties and repeats included).
WITH pts AS (
  SELECT SensorId, timestamp, Readings['PM2_5'] AS PM2_5
  FROM enriched_archive
  WHERE SensorType = 'air_quality' AND timestamp IS NOT NULL
    AND Readings['PM2_5'] IS NOT NULL AND NOT isnan(Readings['PM2_5'])
)
SELECT SensorId, timestamp, PM2_5,
       count(*) OVER w AS n_10m, avg(PM2_5) OVER w AS avg_10m
FROM pts
WINDOW w AS (PARTITION BY SensorId ORDER BY epoch_us(timestamp)
             RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
