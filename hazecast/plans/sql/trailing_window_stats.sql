SELECT request_id, city_id, prediction_time, COLUMNS('^pm25_roll') FROM {request_features}
