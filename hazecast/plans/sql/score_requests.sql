SELECT request_id, city_id, name AS city, prediction_time, prediction_time + INTERVAL 24 HOUR AS forecast_time,
       24 AS forecast_horizon_h, pm25_predicted, aqi_category, model_version, missing_features AS feature_warnings
FROM {accepted_requests}
JOIN {request_forecasts} USING (city_id, prediction_time)
JOIN {champion_feature_alignment} USING (city_id, model_version)
LEFT JOIN cities USING (city_id)
