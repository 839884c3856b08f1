SELECT city_id, coalesce(model_version, 'unknown') AS model_version, count(*) AS pair_count,
       sqrt(avg(error ^ 2)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias,
       if(min(actual) = max(actual), NULL, 1 - rmse ^ 2 / var_pop(actual)) AS r2,
       count(*) FILTER (pm25_predicted >= 0 AND [pm25_predicted > high FOR high IN [12, 35.4, 55.4, 150.4, 250.4]]
                                                = [actual > high FOR high IN [12, 35.4, 55.4, 150.4,
                                                    250.4]]) AS category_hits
FROM {forecast_vs_actual} WHERE status = 'matched' GROUP BY 1, 2
