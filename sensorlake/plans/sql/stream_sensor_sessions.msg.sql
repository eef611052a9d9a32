, stamped AS (
  SELECT SensorId, event_time,
         lag(event_time) OVER (PARTITION BY SensorId ORDER BY event_time) AS prev_time
  FROM enriched WHERE event_time IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_time IS NULL OR event_time - prev_time >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY SensorId ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
  FROM stamped
),
sessions AS (
  SELECT SensorId, min(event_time) AS session_start, max(event_time) + INTERVAL 10 MINUTE AS session_end,
         count(*) AS readings, min(event_time) AS first_reading, max(event_time) AS last_reading
  FROM numbered GROUP BY SensorId, session_no
)
SELECT * FROM sessions
WHERE session_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM enriched)
