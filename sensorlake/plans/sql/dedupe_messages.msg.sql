, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM decoded
)
SELECT "partition", "offset", arrival, SensorId, SensorType, Timestamp, copies FROM ranked WHERE rn = 1
