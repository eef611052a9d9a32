SELECT "partition", "offset", Readings['temperature'] AS temperature,
       CASE WHEN trunc(Readings['humidity']) BETWEEN -2147483648 AND 2147483647
            THEN CAST(trunc(Readings['humidity']) AS INTEGER) END AS humidity,
       Readings['wind_speed'] AS wind_speed
FROM decoded
