WITH records AS (SELECT *, ts::DATE AS utc_date FROM {sensor_records} WHERE pollutant = 'pm25' AND ts IS NOT NULL)
SELECT city_id, sensor_id, utc_date, (count(DISTINCT hour(ts)) FILTER (value BETWEEN 0
       AND 1000))::INTEGER AS valid_hours,
       (24 - valid_hours) / 24 AS missing_share, missing_share > 0.2 AS alert
FROM (SELECT city_id, sensor_id, unnest(generate_series(min(utc_date), max(utc_date), INTERVAL 1 DAY))::DATE AS utc_date
      FROM records GROUP BY city_id, sensor_id)
LEFT JOIN records USING (city_id, sensor_id, utc_date)
GROUP BY city_id, sensor_id, utc_date
