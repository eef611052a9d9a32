-- The default analyst summary: rows and time span per stored table (and per sensor type).
SELECT 'enriched' AS table_name, SensorType AS part, count(*) AS row_count,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM enriched_archive GROUP BY SensorType
UNION ALL
SELECT 'aggregated', CAST(NULL AS VARCHAR), count(*), min("window"."start"), max("window"."end")
FROM aggregated_archive
