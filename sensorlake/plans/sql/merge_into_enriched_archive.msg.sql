, source AS (
  SELECT timezone('UTC', event_time) AS "timestamp", SensorId, SensorType, Readings, Location, Status, temperature, humidity,
         wind_speed, CO, NO2, PM10, PM2_5, ozone, latitude, longitude, arrival, "partition", "offset"
  FROM enriched
),
latest AS (
  SELECT * EXCLUDE (rn, arrival, "partition", "offset") FROM (
    SELECT *, row_number() OVER (PARTITION BY SensorId, "timestamp" ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS rn
    FROM source WHERE "timestamp" IS NOT NULL)
  WHERE rn = 1
),
untimed AS (
  SELECT * EXCLUDE (rn, arrival, "partition", "offset") FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS rn FROM source WHERE "timestamp" IS NULL)
  WHERE rn = 1
)
SELECT * FROM enriched_archive t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.SensorId = t.SensorId AND l."timestamp" = t."timestamp")
UNION ALL SELECT * FROM latest
UNION ALL SELECT * FROM untimed
