-- Stored windows whose avg_CO is more than three sample deviations from the site's mean.
WITH rows AS (
  SELECT * FROM aggregated_archive WHERE avg_CO IS NOT NULL AND NOT isnan(avg_CO)
),
stats AS (
  SELECT lat, lon, count(*) AS n, avg(avg_CO) AS m, stddev_samp(avg_CO) AS sd
  FROM rows GROUP BY lat, lon
)
SELECT r.window, r.lat, r.lon, r.avg_CO, r.avg_temperature, (r.avg_CO - s.m) / s.sd AS z
FROM rows r JOIN stats s ON r.lat = s.lat AND r.lon = s.lon
WHERE s.n >= 3 AND s.sd > 0 AND abs(r.avg_CO - s.m) > 3 * s.sd
