-- A compacted copy holds exactly the stored rows.
SELECT * FROM aggregated_archive
