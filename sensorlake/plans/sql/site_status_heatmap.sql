-- Stored status counts per matched site and UTC hour of day.
WITH keyed AS (
  SELECT timestamp, Status,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon
  FROM enriched_archive
  WHERE timestamp IS NOT NULL
)
SELECT s.site_id, CAST(hour(timezone('UTC', k.timestamp)) AS INTEGER) AS hour_of_day, k.Status, count(*) AS messages
FROM keyed k JOIN sites s ON k.lat = s.latitude AND k.lon = s.longitude
GROUP BY 1, 2, 3
