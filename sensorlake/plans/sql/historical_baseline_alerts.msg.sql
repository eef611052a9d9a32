, history AS (
  SELECT CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon,
         hour(timezone('UTC', timestamp)) AS hod, Readings['PM2_5'] AS pm
  FROM enriched_archive
  WHERE SensorType = 'air_quality' AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND Readings['PM2_5'] IS NOT NULL AND NOT isnan(Readings['PM2_5'])
),
baseline AS (
  SELECT lat, lon, hod, avg(pm) AS baseline_mean, stddev_samp(pm) AS baseline_sd
  FROM history GROUP BY 1, 2, 3 HAVING count(*) >= 2
),
incoming AS (
  SELECT "partition", "offset", SensorId, event_time,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon,
         hour(event_time) AS hod, Readings['PM2_5'] AS pm
  FROM enriched
  WHERE SensorType = 'air_quality' AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND Readings['PM2_5'] IS NOT NULL AND NOT isnan(Readings['PM2_5'])
)
SELECT i."partition", i."offset", i.SensorId, i.event_time AS "timestamp", i.lat, i.lon, i.pm AS PM2_5,
       b.baseline_mean, b.baseline_sd
FROM incoming i JOIN baseline b ON i.lat = b.lat AND i.lon = b.lon AND i.hod = b.hod
WHERE i.pm > b.baseline_mean + 3 * b.baseline_sd
