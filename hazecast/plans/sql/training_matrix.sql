WITH features AS (SELECT * EXCLUDE (target_category) FROM {build_features_leak_free}), incomplete AS (
    FROM features UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city_id, ts))))
    QUALIFY value IS NULL AND count(value) OVER (PARTITION BY name) > 0
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, city_id) - 1 AS row_idx,
           floor(0.8 * count(*) OVER ())::BIGINT AS m, m // 2 AS f, (m - f) // 5 AS s
    FROM features ANTI JOIN incomplete USING (city_id, ts)
)
SELECT city_id, ts, row_idx, if(row_idx < m, 'train', 'test') AS split,
       CASE WHEN row_idx < f OR row_idx >= m THEN NULL WHEN row_idx >= f + 4 * s THEN 5
            ELSE (row_idx - f) // s + 1 END::INTEGER AS fold,
       * EXCLUDE (city_id, ts, row_idx, m, f, s)
FROM numbered
