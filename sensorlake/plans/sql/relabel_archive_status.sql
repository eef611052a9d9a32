-- Status recomputed from the stored maps by the producer's rules.
WITH scored AS (
  SELECT SensorId, timestamp, SensorType, Status, Readings, Location,
         coalesce(list_bool_or(list_transform(map_entries(Readings),
                  lambda e: e.value IS NULL OR isnan(e.value) OR e.key = '')), false) AS missing,
         (coalesce(Readings['PM2_5'] > 120 AND NOT isnan(Readings['PM2_5']), false)::INT
          + coalesce(Readings['PM10'] > 350 AND NOT isnan(Readings['PM10']), false)::INT
          + coalesce(Readings['ozone'] > 175 AND NOT isnan(Readings['ozone']), false)::INT
          + coalesce(Readings['CO'] > 35 AND NOT isnan(Readings['CO']), false)::INT
          + coalesce(Readings['NO2'] > 100 AND NOT isnan(Readings['NO2']), false)::INT) AS high,
         (coalesce(Readings['PM2_5'] > 60 AND Readings['PM2_5'] <= 120, false)::INT
          + coalesce(Readings['PM10'] > 100 AND Readings['PM10'] <= 350, false)::INT
          + coalesce(Readings['ozone'] > 100 AND Readings['ozone'] <= 175, false)::INT
          + coalesce(Readings['CO'] > 9 AND Readings['CO'] <= 35, false)::INT
          + coalesce(Readings['NO2'] > 50 AND Readings['NO2'] <= 100, false)::INT) AS raised
  FROM enriched_archive
  WHERE SensorType IN ('air_quality', 'weather')
)
SELECT SensorId, timestamp, SensorType, Status AS stored_status,
       CASE WHEN missing THEN 'ERROR'
            WHEN SensorType = 'air_quality' THEN
              CASE WHEN high >= 2 THEN 'DANGEROUS'
                   WHEN raised >= 3 THEN 'MODERATE'
                   WHEN raised = 2 OR high = 1 THEN 'ACCEPTABLE'
                   ELSE 'SAFE' END
            WHEN coalesce((Location['longitude'] > 30 OR Location['longitude'] < -25)
                          AND NOT isnan(Location['longitude']), false)
             AND coalesce((Readings['humidity'] > 90 AND NOT isnan(Readings['humidity']))
                          OR (Readings['temperature'] > 32.2 AND NOT isnan(Readings['temperature'])), false)
              THEN 'WARNING'
            ELSE 'OK' END AS status
FROM scored
