SELECT f.city_id, alias, model_version, count(*) AS hour_count, sqrt(avg((pm25_predicted - pm25) ^ 2)) AS rmse,
       avg(abs(pm25_predicted - pm25)) AS mae, avg(pm25_predicted - pm25) AS bias
FROM {forecasts_of features=stored_hour_features} f
JOIN {usable_hours} later ON later.city_id = f.city_id AND later.ts = prediction_time + INTERVAL 24 HOUR
GROUP BY ALL
