, id_counts AS (SELECT SensorId, count(*) AS messages FROM decoded GROUP BY SensorId),
id_parts AS (
  SELECT SensorId, messages, regexp_replace(SensorId, '^\s+|\s+$', '', 'g') AS t FROM id_counts
),
id_parsed AS (
  SELECT *, regexp_full_match(t, '(weather|air_quality)_[0-9]+') AS shaped,
         TRY_CAST(regexp_extract(t, '_([0-9]+)$', 1) AS BIGINT) AS n
  FROM id_parts
)
SELECT SensorId,
       CASE WHEN shaped AND n IS NOT NULL THEN regexp_extract(t, '^(weather|air_quality)_', 1) END AS sensor_type,
       CASE WHEN shaped AND n IS NOT NULL THEN n END AS sensor_number,
       CASE WHEN shaped AND n IS NOT NULL THEN regexp_extract(t, '^(weather|air_quality)_', 1) || '_' || lpad(CAST(n AS VARCHAR), CAST(greatest(4, length(CAST(n AS VARCHAR))) AS INTEGER), '0') END AS canonical_id,
       messages
FROM id_parsed
