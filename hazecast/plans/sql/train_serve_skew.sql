SELECT variant, city_id, feature, count(*) AS row_count,
       count(*) FILTER ((trained IS NULL) != (served IS NULL)) AS null_mismatches,
       count(*) FILTER (abs(trained - served) > 0.00001) AS value_mismatches,
       avg(abs(trained - served)) FILTER (abs(trained - served) > 0.00001) AS mean_abs_diff
FROM (FROM {trained_hours} UNPIVOT INCLUDE NULLS (trained FOR feature IN (COLUMNS('^pm25_'))))
JOIN (FROM {stored_hour_features} UNPIVOT INCLUDE NULLS (served FOR feature IN (COLUMNS('^pm25_'))))
     USING (city_id, prediction_time, feature)
GROUP BY ALL
