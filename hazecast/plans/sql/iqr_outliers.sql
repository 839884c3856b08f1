WITH fences AS (
    SELECT stage, city_id, measure, count(*) AS value_count,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {stage_cells} WHERE value IS NOT NULL GROUP BY stage, city_id, measure
)
SELECT fences.*, count(*) FILTER (lower_fence - value > 1e-9 OR value - upper_fence > 1e-9) AS outlier_count
FROM fences JOIN {stage_cells} USING (stage, city_id, measure) GROUP BY ALL
