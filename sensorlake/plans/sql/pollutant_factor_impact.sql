-- Least-squares fits of hourly site PM2.5 on each weather factor.
WITH keyed AS (
  SELECT date_trunc('hour', timezone('UTC', timestamp)) AS hour, SensorType, Readings,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
  WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND SensorType IN ('air_quality', 'weather')
),
hours AS (
  SELECT lat, lon, hour,
         avg(CASE WHEN SensorType = 'air_quality' AND NOT isnan(Readings['PM2_5']) THEN Readings['PM2_5'] END) AS pm,
         avg(CASE WHEN SensorType = 'weather' AND NOT isnan(Readings['humidity']) THEN Readings['humidity'] END) AS humidity,
         avg(CASE WHEN SensorType = 'weather' AND NOT isnan(Readings['temperature']) THEN Readings['temperature'] END) AS temperature,
         avg(CASE WHEN SensorType = 'weather' AND NOT isnan(Readings['wind_speed']) THEN Readings['wind_speed'] END) AS wind_speed
  FROM keyed GROUP BY 1, 2, 3
),
pairs AS (
  SELECT 'humidity' AS factor, pm, humidity AS x FROM hours
  UNION ALL SELECT 'temperature', pm, temperature FROM hours
  UNION ALL SELECT 'wind_speed', pm, wind_speed FROM hours
)
SELECT factor, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_slope(pm, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_intercept(pm, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN regr_r2(pm, x) END AS r2
FROM pairs WHERE pm IS NOT NULL AND x IS NOT NULL
GROUP BY factor
