-- The clock-hour features before and after the waiting batches are upserted.
SELECT age, city_id, ts, pm25,
       max(pm25) OVER (series RANGE BETWEEN 24 FOLLOWING AND 24 FOLLOWING) AS target,
       max(pm25) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS pm25_lag_1h,
       max(pm25) OVER (series RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING) AS pm25_lag_3h,
       max(pm25) OVER (series RANGE BETWEEN 6 PRECEDING AND 6 PRECEDING) AS pm25_lag_6h,
       max(pm25) OVER (series RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS pm25_lag_12h,
       max(pm25) OVER (series RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS pm25_lag_24h,
       max(pm25) OVER (series RANGE BETWEEN 48 PRECEDING AND 48 PRECEDING) AS pm25_lag_48h,
       max(pm25) OVER (series RANGE BETWEEN 72 PRECEDING AND 72 PRECEDING) AS pm25_lag_72h,
       avg(pm25) OVER last_6 AS pm25_roll_6h_mean,
       stddev_samp(pm25) OVER last_6 AS pm25_roll_6h_std,
       max(pm25) OVER last_6 AS pm25_roll_6h_max,
       avg(pm25) OVER last_12 AS pm25_roll_12h_mean,
       stddev_samp(pm25) OVER last_12 AS pm25_roll_12h_std,
       max(pm25) OVER last_12 AS pm25_roll_12h_max,
       avg(pm25) OVER last_24 AS pm25_roll_24h_mean,
       stddev_samp(pm25) OVER last_24 AS pm25_roll_24h_std,
       max(pm25) OVER last_24 AS pm25_roll_24h_max
FROM (SELECT 'old' AS age, * FROM {stored_hours} UNION ALL SELECT 'new', * FROM {master_upsert_by_column})
WHERE pm25 BETWEEN 0 AND 1000
WINDOW series AS (PARTITION BY age, city_id ORDER BY epoch(ts) / 3600),
       last_6 AS (series RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING),
       last_12 AS (series RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING),
       last_24 AS (series RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
