SELECT request_id, city_id, prediction_time FROM {request_validation} WHERE status = 'ok'
