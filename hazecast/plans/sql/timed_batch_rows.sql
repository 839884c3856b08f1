-- Each waiting row once, and whether its city already had a row six hours later when it arrived.
WITH known AS (
    SELECT city_id, ingested_at, max(ts) AS newest FROM {hour_versions} GROUP BY ALL
)
SELECT *, EXISTS (FROM known k WHERE k.city_id = v.city_id AND k.newest >= v.ts + INTERVAL 6 HOUR
                                 AND (k.ingested_at IS NULL OR k.ingested_at < v.ingested_at)) AS is_late
FROM {hour_versions} v WHERE row_id IS NOT NULL
