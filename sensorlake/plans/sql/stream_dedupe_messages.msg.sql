, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival, "partition", "offset") AS rn FROM decoded
)
SELECT "partition", "offset", arrival, SensorId, Timestamp FROM ranked WHERE rn = 1
