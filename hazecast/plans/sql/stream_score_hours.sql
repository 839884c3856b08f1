SELECT city_id, prediction_time, prediction_time + INTERVAL 24 HOUR AS forecast_time, pm25_predicted, aqi_category,
       model_version
FROM {forecasts_of features=batch_hour_features} WHERE alias = 'champion'
