, lags AS (
  SELECT "partition", (epoch_us(arrival) - epoch_us(event_time)) / 1e6 AS lag FROM enriched WHERE event_time IS NOT NULL
)
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE lag > 10) AS late_10s,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, max(lag) AS max_lag_seconds, min(lag) AS min_lag_seconds
FROM lags GROUP BY "partition"
