SELECT request_id, city_id, if(status = 'ok' AND model_version IS NULL, 'no_champion', status) AS status,
       prediction_time,
       pm25_predicted, aqi_category, model_version
FROM {request_validation} LEFT JOIN {request_forecasts} USING (city_id, prediction_time)
