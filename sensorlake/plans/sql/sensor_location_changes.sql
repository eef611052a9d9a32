-- Sensors seen at two or more rounded-coordinate sites.
WITH keyed AS (
  SELECT SensorId, timestamp,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT SensorId, count(DISTINCT (lat, lon)) AS sites_seen, count(*) AS rows,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM keyed GROUP BY SensorId HAVING count(DISTINCT (lat, lon)) >= 2
