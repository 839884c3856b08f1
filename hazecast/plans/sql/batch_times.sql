SELECT DISTINCT city_id, ts AS prediction_time FROM hourly_batches
