SELECT city_id, city, prediction_time, prediction_time + INTERVAL 24 HOUR AS forecast_time, 24 AS forecast_horizon_h,
       pm25_predicted, aqi_category, model_version, null_features, if(alias IS NULL, 'no_champion', 'ok') AS status
FROM (SELECT city_id, city, prediction_time,
             (34 - list_count([*COLUMNS(* EXCLUDE (city_id, city, prediction_time))]))::INTEGER AS null_features
      FROM {city_features})
LEFT JOIN (FROM {forecasts_of features=city_features} WHERE alias = 'champion') USING (city_id, prediction_time)
