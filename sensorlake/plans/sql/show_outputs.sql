-- Rows printed per stored table: at most 50.
SELECT 'enriched' AS table_name, least(50, count(*)) AS rows_shown FROM enriched_archive
UNION ALL
SELECT 'aggregated', least(50, count(*)) FROM aggregated_archive
