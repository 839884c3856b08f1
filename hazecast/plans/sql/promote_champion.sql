SELECT city_id, newest.version AS new_version, champion.version AS champion_version, newest.test_rmse AS new_rmse,
       champion.test_rmse AS champion_rmse, (champion_rmse - new_rmse) / nullif(champion_rmse, 0) AS improvement,
       CASE WHEN new_rmse IS NULL THEN 'no_new_metric' WHEN champion_version IS NULL THEN 'first'
            WHEN champion_version = new_version THEN 'already_champion'
                WHEN champion_rmse IS NULL THEN 'no_champion_metric'
            WHEN new_rmse <= champion_rmse * 0.96 THEN 'improved' ELSE 'kept' END AS decision,
       decision IN ('first', 'improved') AS promoted
FROM (FROM {version_scores} QUALIFY turn = max(turn) OVER (PARTITION BY city_id)) newest
LEFT JOIN (FROM {version_scores} WHERE alias = 'champion' QUALIFY turn = max(turn) OVER (PARTITION BY city_id)) champion
     USING (city_id)
