SELECT * EXCLUDE (grid_ts, weather_ts) FROM {request_features}
