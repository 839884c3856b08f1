SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY test_rmse, seq, run_id))::INTEGER AS place,
       run_id, city_id, run_name AS model, test_rmse, test_mae, test_r2, cv_mean_rmse, cv_std_rmse
FROM {run_scores} WHERE experiment = 'comparison' AND status = 'FINISHED' AND test_rmse IS NOT NULL
