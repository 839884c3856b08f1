WITH outcomes AS (
    SELECT forecast_id, f.city_id, forecast_time, pm25_predicted, pm25 AS actual, pm25_predicted - pm25 AS error,
           CASE WHEN pm25_predicted IS NULL THEN 'no_forecast' WHEN pm25 IS NULL THEN 'no_actual'
                ELSE 'matched' END AS status
    FROM {forecast_vs_actual} f
    LEFT JOIN (FROM {master_upsert_by_column} WHERE pm25 BETWEEN 0 AND 1000) m
      ON m.city_id = f.city_id AND m.ts = forecast_time
), weekly AS (
    SELECT *, count(error) OVER (PARTITION BY city_id, forecast_time::DATE) > 0 AS has_match,
           if(has_match, count(error) OVER week, NULL) AS pair_count,
           if(has_match, sqrt(avg(error ^ 2) OVER week), NULL) AS rmse_7d
    FROM outcomes WINDOW week AS (PARTITION BY city_id ORDER BY forecast_time::DATE RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT weekly.* EXCLUDE (has_match), coalesce(rmse_7d / nullif(champion_rmse, 0) - 1 > 0.15, false) AS alert
FROM weekly LEFT JOIN {promote_champion} USING (city_id)
