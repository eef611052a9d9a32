SELECT CAST(event_time AS DATE) AS event_date, count(*) AS rows FROM enriched GROUP BY 1
