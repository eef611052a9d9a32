-- Pearson correlation of window-average CO and temperature per site.
SELECT lat, lon, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(avg_CO) > 0 AND var_samp(avg_temperature) > 0
            THEN corr(avg_CO, avg_temperature) END AS corr_co_temperature
FROM aggregated_archive
WHERE avg_CO IS NOT NULL AND NOT isnan(avg_CO)
  AND avg_temperature IS NOT NULL AND NOT isnan(avg_temperature)
GROUP BY lat, lon
