SELECT forecast_id, f.city_id, model_version, forecast_time, pm25_predicted, pm25 AS actual,
       pm25_predicted - pm25 AS error,
       CASE WHEN pm25_predicted IS NULL THEN 'no_forecast'
           WHEN pm25 IS NULL THEN 'no_actual' ELSE 'matched' END AS status
FROM (SELECT DISTINCT * REPLACE (if(isnan(pm25_predicted), NULL, pm25_predicted) AS pm25_predicted) FROM forecast_log) f
LEFT JOIN {usable_hours} u ON u.city_id = f.city_id AND u.ts = forecast_time
