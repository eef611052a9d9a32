-- Share of recomputed ERROR statuses per matched site and UTC day.
WITH keyed AS (
  SELECT timestamp, SensorType, Readings,
         CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lat,
         CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS lon,
         coalesce(list_bool_or(list_transform(map_entries(Readings),
                  lambda e: e.value IS NULL OR isnan(e.value) OR e.key = '')), false) AS missing
  FROM enriched_archive
  WHERE timestamp IS NOT NULL AND SensorType IN ('air_quality', 'weather')
)
SELECT s.site_id, CAST(timezone('UTC', k.timestamp) AS DATE) AS day, any_value(s.site_code) AS site_code,
       count(*) AS messages, count(*) FILTER (WHERE k.missing) AS errors,
       count(*) FILTER (WHERE k.missing) / count(*) AS error_rate
FROM keyed k JOIN sites s ON k.lat = s.latitude AND k.lon = s.longitude
GROUP BY 1, 2
