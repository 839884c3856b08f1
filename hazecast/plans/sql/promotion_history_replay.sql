WITH RECURSIVE replay AS (
    SELECT DISTINCT city_id, 0::BIGINT AS turn, false AS promoted, NULL::VARCHAR AS champion_after,
           NULL::VARCHAR AS challenger_after, NULL::DOUBLE AS champion_rmse
    FROM model_versions
    UNION ALL
    SELECT city_id, turn, wins, if(wins, version, champion_after), if(wins, champion_after, challenger_after),
           if(wins, test_rmse, champion_rmse)
    FROM (SELECT v.*, champion_after, challenger_after, champion_rmse,
                 test_rmse IS NOT NULL AND (champion_after IS NULL OR test_rmse <= 0.96 * champion_rmse) AS wins
          FROM replay r JOIN {version_scores} v ON v.city_id = r.city_id AND v.turn = r.turn + 1)
)
SELECT city_id, version, test_rmse, promoted, champion_after, challenger_after
FROM {version_scores} JOIN replay USING (city_id, turn)
