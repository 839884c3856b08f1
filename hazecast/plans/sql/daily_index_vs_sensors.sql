WITH pairs AS (
    SELECT city_id, ts::DATE AS utc_date, spread.pm25 AS estimate, round(measured.pm25, 6) AS sensor,
           [12, 35.4, 55.4, 150.4, 250.4]::DOUBLE[] AS tops
    FROM {ingest_daily_index} spread JOIN {ingest_sensor_hourly} measured USING (city_id, ts)
    WHERE sensor BETWEEN 0 AND 1000
)
SELECT city_id, count(*) AS hour_count, count(DISTINCT utc_date) AS day_count, avg(estimate) AS index_mean,
       avg(sensor) AS sensor_mean, index_mean / nullif(sensor_mean, 0) AS scale_ratio,
       sqrt(avg((estimate - sensor) ^ 2)) AS pattern_rmse, sqrt(avg((pm25 - sensor) ^ 2)) AS flat_rmse,
       count(*) FILTER ([estimate <= top FOR top IN tops] = [sensor <= top FOR top IN tops]) AS category_hits
FROM pairs JOIN {daily_index_concentration} USING (city_id, utc_date) GROUP BY city_id
