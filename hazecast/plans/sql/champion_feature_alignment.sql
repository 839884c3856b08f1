WITH lists AS (
    SELECT city_id, version,
           ['owm_pm25', 'owm_pm10', 'owm_co', 'owm_no2', 'owm_o3', 'temperature', 'humidity', 'wind_speed',
            'pressure', 'pm25_lag_1h', 'pm25_lag_3h', 'pm25_lag_6h', 'pm25_lag_12h', 'pm25_lag_24h', 'pm25_lag_48h',
            'pm25_lag_72h', 'pm25_roll_6h_mean', 'pm25_roll_6h_std', 'pm25_roll_6h_max', 'pm25_roll_12h_mean',
            'pm25_roll_12h_std', 'pm25_roll_12h_max', 'pm25_roll_24h_mean', 'pm25_roll_24h_std',
            'pm25_roll_24h_max', 'hour_of_day', 'day_of_week', 'month', 'is_weekend', 'sin_hour', 'cos_hour',
            'sin_month', 'cos_month', 'humidity_x_temp'] AS served,
           coalesce(regexp_full_match(value, '\[ *''[^'']+''( *, *''[^'']+'')* *\]'), false) AS is_stored,
           if(is_stored, regexp_extract_all(value, '''([^'']+)''', 1), served) AS listed
    FROM {alias_holders} LEFT JOIN (FROM {run_params} WHERE name = 'feature_cols') USING (run_id)
    WHERE alias = 'champion'
)
SELECT city_id, version AS model_version, if(is_stored, 'stored', 'fallback') AS list_status,
       len(listed)::INTEGER AS feature_count,
       [name FOR name IN listed IF NOT list_contains(served, name)] AS missing_features,
       list_sort([name FOR name IN served IF NOT list_contains(listed, name)]) AS unused_features
FROM lists
