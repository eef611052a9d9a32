-- The stored enriched table as stored.
SELECT * FROM enriched_archive
