-- Coordinates rounded half away from zero on their shortest decimal text.
SELECT SensorId, timestamp, latitude, longitude,
       CASE WHEN isnan(latitude) THEN latitude
            ELSE CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS lat,
       CASE WHEN isnan(longitude) THEN longitude
            ELSE CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) END AS lon
FROM enriched_archive
