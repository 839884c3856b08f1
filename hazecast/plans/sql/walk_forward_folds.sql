WITH sizes AS (
    SELECT city_id, list(ts ORDER BY ts) AS times, count(*) AS n, floor(0.8 * n)::BIGINT AS m, m // 2 AS f,
           (m - f) // 5 AS s
    FROM {build_features_leak_free} GROUP BY city_id
)
SELECT city_id, if(k = 6, 'test', 'fold_' || k) AS stage, if(k = 6, m, f + (k - 1) * s) AS fit_rows,
       CASE k WHEN 6 THEN n - m WHEN 5 THEN m - fit_rows ELSE s END AS scored_rows,
       if(scored_rows > 0, times[fit_rows + 1], NULL) AS scored_from,
       if(scored_rows > 0, times[fit_rows + scored_rows], NULL) AS scored_to, scored_rows < 10 AS too_small
FROM (SELECT *, unnest(range(1, 7)) AS k FROM sizes)
