WITH hours AS (
    SELECT city_id, ts AS prediction_time, bool_and(is_late) AS all_late, count(*) FILTER (is_late) AS late_rows
    FROM {timed_batch_rows} GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN all_late THEN 'late' WHEN newest < prediction_time + INTERVAL 6 HOUR THEN 'open'
                   WHEN model_version IS NULL THEN 'no_champion' ELSE 'ok' END AS status
    FROM hours JOIN (SELECT city_id, max(ts) AS newest FROM {hour_versions} GROUP BY ALL) USING (city_id)
    LEFT JOIN (FROM {forecasts_of features=on_time_features} WHERE alias = 'champion') USING (city_id, prediction_time)
)
SELECT city_id, prediction_time, prediction_time + INTERVAL 24 HOUR AS forecast_time, status, late_rows,
       if(status = 'ok', COLUMNS(['pm25_predicted', 'aqi_category', 'model_version']), NULL) AS '\0'
FROM judged
