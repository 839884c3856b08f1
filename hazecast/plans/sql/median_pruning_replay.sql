WITH RECURSIVE trials AS (
    SELECT run_id, session_id, seq, [list_avg(scores[1:k]) FOR k IN range(1, 6)] AS means,
           row_number() OVER (PARTITION BY session_id ORDER BY seq, run_id) AS turn
    FROM {run_scores} WHERE experiment = 'tuning' AND fold_count = 5
), replay AS (
    SELECT DISTINCT session_id, 0::BIGINT AS turn, NULL::BIGINT AS stop, []::DOUBLE[][] AS completed FROM trials
    UNION ALL
    SELECT session_id, turn, stop, if(stop IS NULL, list_append(completed, means), completed)
    FROM (SELECT t.*, completed,
                 [k FOR k IN [3, 4, 5] IF len(completed) >= 10
                      AND list_min(means[1:k]) - list_median([other[k] FOR other IN completed]) > 1e-9][1] AS stop
          FROM replay r JOIN trials t ON t.session_id = r.session_id AND t.turn = r.turn + 1)
)
SELECT run_id, session_id, seq, if(stop IS NULL, 'complete', 'pruned') AS state,
       coalesce(stop, 5)::INTEGER AS folds_run,
       means[folds_run] AS running_rmse
FROM trials JOIN replay USING (session_id, turn)
