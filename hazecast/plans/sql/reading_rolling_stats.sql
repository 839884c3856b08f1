SELECT DISTINCT ON (city_id, ts) city_id, ts, count(*) OVER day AS reading_count, avg(value) OVER day AS roll_mean,
       if(reading_count = 1, 0, stddev_samp(value) OVER day) AS roll_std, max(value) OVER day AS roll_max
FROM {usable_readings} WHERE pollutant = 'pm25' AND value BETWEEN 0 AND 1000
WINDOW day AS (PARTITION BY city_id ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
