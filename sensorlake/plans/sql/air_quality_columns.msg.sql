SELECT "partition", "offset",
       CASE WHEN trunc(Readings['CO']) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(Readings['CO']) AS INTEGER) END AS CO,
       CASE WHEN trunc(Readings['NO2']) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(Readings['NO2']) AS INTEGER) END AS NO2,
       CASE WHEN trunc(Readings['PM10']) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(Readings['PM10']) AS INTEGER) END AS PM10,
       CASE WHEN trunc(Readings['PM2_5']) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(Readings['PM2_5']) AS INTEGER) END AS PM2_5,
       CASE WHEN trunc(Readings['ozone']) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(Readings['ozone']) AS INTEGER) END AS ozone
FROM decoded
