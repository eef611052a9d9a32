-- Stored readings with the site whose coordinates equal their rounded coordinates.
WITH keyed AS (
  SELECT SensorId, SensorType, timestamp,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
)
SELECT k.SensorId, k.SensorType, k.timestamp, k.lat, k.lon, s.site_id, s.site_code, s.zone
FROM keyed k LEFT JOIN sites s ON k.lat = s.latitude AND k.lon = s.longitude
