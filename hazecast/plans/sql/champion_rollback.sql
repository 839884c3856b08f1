SELECT city_id, champion.version AS champion_before, challenger.version AS challenger_before,
       utc_date, rmse_7d, baseline_rmse, degradation,
       CASE WHEN degradation IS NULL THEN 'unmonitored' WHEN NOT alert THEN 'healthy'
            WHEN challenger_before IS NULL THEN 'no_challenger' ELSE 'rolled_back' END AS decision,
       if(decision = 'rolled_back', challenger_before, champion_before) AS champion_after,
       if(decision = 'rolled_back', NULL, challenger_before) AS challenger_after
FROM (FROM {alias_holders} WHERE alias = 'champion') champion
LEFT JOIN (FROM {alias_holders} WHERE alias = 'challenger') challenger USING (city_id)
LEFT JOIN (SELECT DISTINCT ON (city_id) * FROM {drift_alert} ORDER BY city_id, utc_date DESC) USING (city_id)
