WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY city_id, measure ORDER BY ts) AS gap,
           min(ts) OVER (PARTITION BY city_id) AS city_first, max(ts) OVER (PARTITION BY city_id) AS city_last
    FROM {stage_cells} WHERE stage = 'clean' AND measure IN ('temperature', 'humidity', 'wind_speed', 'pressure')
)
SELECT city_id, measure, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count,
       CASE WHEN first_ts = city_first AND last_ts = city_last THEN 'whole' WHEN first_ts = city_first THEN 'start'
            WHEN last_ts = city_last THEN 'end' ELSE 'inside' END AS place
FROM cells WHERE value IS NULL GROUP BY city_id, measure, gap, city_first, city_last
