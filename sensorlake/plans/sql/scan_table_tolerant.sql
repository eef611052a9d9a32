-- The stored window averages as stored (all files readable).
SELECT * FROM aggregated_archive
