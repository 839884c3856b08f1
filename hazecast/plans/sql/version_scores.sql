SELECT v.city_id, version, alias, test_rmse,
       row_number() OVER (PARTITION BY v.city_id ORDER BY version::HUGEINT) AS turn
FROM model_versions v LEFT JOIN {run_scores} USING (run_id)
