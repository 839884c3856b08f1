SELECT 'shifted' AS variant, city_id, ts AS prediction_time, COLUMNS('^pm25_(lag|roll)') FROM {build_features}
UNION ALL SELECT 'leak_free', city_id, ts, COLUMNS('^pm25_(lag|roll)') FROM {build_features_leak_free}
