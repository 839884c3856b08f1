SELECT city_id, count(*) AS row_count, avg(pm25) AS pm25_mean, stddev_samp(pm25) AS pm25_std,
       count(delta) AS pair_count,
       avg(delta) AS delta_mean, stddev_samp(delta) AS delta_std, min(delta) AS delta_min, max(delta) AS delta_max
FROM (SELECT *, pm25 - owm_pm25 AS delta FROM {usable_hours}) GROUP BY city_id
