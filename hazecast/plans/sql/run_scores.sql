-- Each run with its test metrics and its fold scores.
WITH tests AS (
    PIVOT {run_metrics} ON name IN ('test_rmse', 'test_mae', 'test_r2') USING max(value)
), folds AS (
    SELECT run_id, list(value ORDER BY name) AS scores, count(*)::INTEGER AS fold_count, avg(value) AS cv_mean_rmse,
           stddev_pop(value) AS cv_std_rmse, first(name[9] ORDER BY value DESC, name)::INTEGER AS worst_fold
    FROM {run_metrics} WHERE regexp_full_match(name, 'cv_fold_[1-5]_rmse') AND value IS NOT NULL GROUP BY run_id
)
SELECT * EXCLUDE (params, metrics) FROM training_runs LEFT JOIN tests USING (run_id) LEFT JOIN folds USING (run_id)
