-- Daily air-quality summary per zone of the matched site.
WITH keyed AS (
  SELECT timestamp, Readings, Status,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
  WHERE timestamp IS NOT NULL AND SensorType = 'air_quality'
)
SELECT coalesce(lower(trim(s.zone)), 'unknown') AS zone, CAST(timezone('UTC', k.timestamp) AS DATE) AS day,
       count(*) AS air_messages,
       avg(CASE WHEN NOT isnan(k.Readings['PM2_5']) THEN k.Readings['PM2_5'] END) AS avg_PM2_5,
       count(*) FILTER (WHERE k.Status = 'DANGEROUS') / count(*) AS dangerous_share
FROM keyed k JOIN sites s ON k.lat = s.latitude AND k.lon = s.longitude
GROUP BY 1, 2
