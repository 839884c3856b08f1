SELECT request_id, city_id, prediction_time, COLUMNS('^pm25_lag') FROM {request_features}
