SELECT run_id, city_id, experiment, fold_count, cv_mean_rmse, cv_std_rmse, worst_fold, test_rmse
FROM {run_scores} WHERE fold_count > 0
