WITH cells AS (
    FROM {hour_versions}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (city_id, ts, row_id, ingested_at, version))))
)
SELECT a.city_id, a.measure, count(*) AS overwrites,
       count(a.value) FILTER (b.value IS NULL) AS erased, count(b.value) FILTER (a.value IS NULL) AS gained,
       count(*) FILTER (a.value != b.value) AS corrected, overwrites - erased - gained - corrected AS unchanged
FROM cells a JOIN cells b ON (a.city_id, a.ts, a.measure, a.version + 1) = (b.city_id, b.ts, b.measure, b.version)
GROUP BY 1, 2
