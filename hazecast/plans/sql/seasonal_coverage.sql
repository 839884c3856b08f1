SELECT months.city_id, month, count(ts) AS hour_count, count(DISTINCT ts::DATE) AS day_count,
       count(DISTINCT year(ts)) AS year_count,
       count(ts) / nullif(sum(count(ts)) OVER (PARTITION BY months.city_id), 0) AS share, avg(pm25) AS mean_pm25
FROM (SELECT city_id, unnest(range(1, 13))::INTEGER AS month FROM (SELECT DISTINCT city_id FROM hourly_master)) months
LEFT JOIN {usable_hours} u ON u.city_id = months.city_id AND month(ts) = month
GROUP BY 1, 2
