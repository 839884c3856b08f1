SELECT city_id, ts AS prediction_time FROM hourly_master
