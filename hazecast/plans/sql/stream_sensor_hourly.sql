SELECT city_id, date_trunc('hour', ts) AS ts, pollutant, count(*) AS reading_count, avg(value) AS mean_value
FROM {usable_readings} GROUP BY 1, 2, 3
