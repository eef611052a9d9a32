-- One single-file snapshot per stored table holding all of its rows.
SELECT 'enriched_combined' AS table_name, count(*) AS rows_written, 1 AS files_written FROM enriched_archive
UNION ALL
SELECT 'aggregated_combined', count(*), 1 FROM aggregated_archive
