SELECT city_id, category, bands.aqi_numeric, count(*) FILTER (aqi_category = category) AS hour_count,
       count(*) FILTER (banded_category = category) AS banded_hour_count, hour_count / count(*) AS share
FROM (SELECT *, unnest(range(6)) AS band FROM {aqi_labels} WHERE pm25 BETWEEN 0 AND 1000)
JOIN {categories} bands ON bands.aqi_numeric = band
GROUP BY 1, 2, 3
