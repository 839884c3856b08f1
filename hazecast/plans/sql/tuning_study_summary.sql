WITH trials AS (SELECT *, round(cv_mean_rmse, 6) AS score FROM {run_scores} WHERE experiment = 'tuning'), best AS (
    SELECT session_id, run_id AS best_run_id, seq AS best_trial, score AS best_cv_mean_rmse
    FROM trials WHERE status = 'FINISHED' AND fold_count = 5
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY score, seq, run_id) = 1
), whole_numbers AS (
    PIVOT (SELECT run_id AS best_run_id, name, try_cast(value AS INTEGER) AS number FROM {run_params}
           WHERE regexp_full_match(value, '\s*[+-]?\d+\s*'))
    ON name IN ('max_depth', 'num_leaves', 'min_child_samples', 'n_estimators') USING max(number)
), fractions AS (
    PIVOT (SELECT run_id AS best_run_id, name, try_cast(value AS DOUBLE) AS number FROM {run_params}
        WHERE isfinite(number))
    ON name IN ('learning_rate', 'subsample', 'colsample_bytree', 'reg_alpha', 'reg_lambda') USING max(number)
)
SELECT *
FROM (SELECT session_id, count(*) AS trial_count, count(*) FILTER (status = 'FINISHED') AS complete_count,
             count(*) FILTER (status = 'PRUNED') AS pruned_count
      FROM trials GROUP BY session_id)
LEFT JOIN best USING (session_id) LEFT JOIN whole_numbers USING (best_run_id) LEFT JOIN fractions USING (best_run_id)
