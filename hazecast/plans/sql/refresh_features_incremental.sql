WITH compared AS (
    SELECT city_id, ts, CASE WHEN had_row IS NULL THEN 'insert'
           WHEN age IS NULL THEN 'delete' ELSE 'update' END AS action,
           * EXCLUDE (city_id, ts, age, had_row)
    FROM (FROM {clock_features} WHERE age = 'new')
    FULL JOIN (SELECT city_id, ts, true AS had_row FROM {features_true_hours}) USING (city_id, ts)
)
SELECT * FROM compared c
SEMI JOIN hourly_batches b ON b.city_id = c.city_id AND epoch(b.ts) BETWEEN epoch(c.ts) - 72 * 3600
    AND epoch(c.ts) + 24 * 3600
