-- Both feature tables before incomplete rows are dropped.
WITH ahead AS (SELECT *, lead(pm25, 24) OVER (PARTITION BY city_id ORDER BY ts) AS target FROM {clean_master})
SELECT *,
       lag(pm25, 1) OVER series AS pm25_lag_1h,
       lag(pm25, 3) OVER series AS pm25_lag_3h,
       lag(pm25, 6) OVER series AS pm25_lag_6h,
       lag(pm25, 12) OVER series AS pm25_lag_12h,
       lag(pm25, 24) OVER series AS pm25_lag_24h,
       lag(pm25, 48) OVER series AS pm25_lag_48h,
       lag(pm25, 72) OVER series AS pm25_lag_72h,
       avg(pm25) OVER last_6 AS pm25_roll_6h_mean,
       stddev_samp(pm25) OVER last_6 AS pm25_roll_6h_std,
       max(pm25) OVER last_6 AS pm25_roll_6h_max,
       avg(pm25) OVER last_12 AS pm25_roll_12h_mean,
       stddev_samp(pm25) OVER last_12 AS pm25_roll_12h_std,
       max(pm25) OVER last_12 AS pm25_roll_12h_max,
       avg(pm25) OVER last_24 AS pm25_roll_24h_mean,
       stddev_samp(pm25) OVER last_24 AS pm25_roll_24h_std,
       max(pm25) OVER last_24 AS pm25_roll_24h_max,
       hour(ts)::INTEGER AS hour_of_day, (isodow(ts) - 1)::INTEGER AS day_of_week,
       month(ts)::INTEGER AS month, (day_of_week >= 5)::INTEGER AS is_weekend,
       sin(2 * pi() * hour_of_day / 24) AS sin_hour, cos(2 * pi() * hour_of_day / 24) AS cos_hour,
       sin(2 * pi() * (month - 1) / 12) AS sin_month, cos(2 * pi() * (month - 1) / 12) AS cos_month,
       humidity * temperature AS humidity_x_temp
FROM (SELECT 'leak_free' AS variant, * FROM ahead UNION ALL SELECT 'shifted', * REPLACE (target AS pm25) FROM ahead)
WINDOW series AS (PARTITION BY variant, city_id ORDER BY ts),
       last_6 AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       last_12 AS (series ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       last_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
