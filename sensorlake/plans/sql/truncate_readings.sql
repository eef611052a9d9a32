-- Temperature and wind speed cut toward zero to one decimal on their shortest decimal text.
SELECT SensorId, timestamp, temperature, wind_speed,
       CASE WHEN isnan(temperature) OR abs(temperature) >= 1e15 THEN temperature
            ELSE CAST(trunc(CAST(CAST(temperature AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS DOUBLE) / 10 END AS temperature_t,
       CASE WHEN isnan(wind_speed) OR abs(wind_speed) >= 1e15 THEN wind_speed
            ELSE CAST(trunc(CAST(CAST(wind_speed AS VARCHAR) AS DECIMAL(38, 18)) * 10) AS DOUBLE) / 10 END AS wind_speed_t
FROM enriched_archive
