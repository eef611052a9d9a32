-- Hourly per-site message count, mean PM2.5 of air rows and mean temperature of weather rows.
WITH keyed AS (
  SELECT timestamp, SensorType, Readings,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
  WHERE timestamp IS NOT NULL AND SensorType IN ('air_quality', 'weather')
)
SELECT s.site_id, date_trunc('hour', timezone('UTC', k.timestamp)) AS hour, any_value(s.site_code) AS site_code,
       count(*) AS messages,
       avg(CASE WHEN k.SensorType = 'air_quality' AND NOT isnan(k.Readings['PM2_5'])
                THEN k.Readings['PM2_5'] END) AS avg_PM2_5,
       avg(CASE WHEN k.SensorType = 'weather' AND NOT isnan(k.Readings['temperature'])
                THEN k.Readings['temperature'] END) AS avg_temperature
FROM keyed k JOIN sites s ON k.lat = s.latitude AND k.lon = s.longitude
GROUP BY s.site_id, date_trunc('hour', timezone('UTC', k.timestamp))
