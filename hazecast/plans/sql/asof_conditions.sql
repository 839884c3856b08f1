SELECT request_id, city_id, prediction_time, weather_ts, temperature, humidity, wind_speed, pressure, grid_ts,
       COLUMNS('^owm_')
FROM {request_features}
