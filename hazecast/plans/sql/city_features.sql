SELECT * EXCLUDE (grid_ts, weather_ts) FROM {features_of points=city_times history=stored_hours}
