SELECT city_id, utc_date, avg(pm25) AS pm25, count(*) AS line_count
FROM {index_lines} WHERE utc_date IS NOT NULL AND pm25 IS NOT NULL GROUP BY ALL
