, sides AS (
  SELECT CASE WHEN SensorType = 'air_quality' THEN 'air' ELSE 'weather' END AS side, max(event_time) AS max_event_time
  FROM enriched
  WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND SensorType IN ('air_quality', 'weather')
  GROUP BY 1
),
both_sides AS (
  SELECT s.side, m.max_event_time, m.max_event_time - INTERVAL 10 SECOND AS watermark
  FROM (VALUES ('air'), ('weather')) s(side) LEFT JOIN sides m ON s.side = m.side
)
SELECT side, max_event_time, watermark FROM both_sides
UNION ALL
SELECT 'query', NULL::TIMESTAMP, CASE WHEN count(watermark) = 2 THEN min(watermark) END FROM both_sides
