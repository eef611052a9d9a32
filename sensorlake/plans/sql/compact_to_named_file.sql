-- A one-file snapshot holds exactly the stored rows.
SELECT * FROM enriched_archive
