WITH gaps AS (
    SELECT *, last_value(possible IGNORE NULLS) OVER earlier AS before,
           max(ts) FILTER (possible IS NOT NULL) OVER earlier AS since,
           coalesce(min(ts) FILTER (possible IS NOT NULL) OVER later - INTERVAL 1 HOUR, max(ts) OVER later) AS through
    FROM {possible_cells} WHERE measure IN ('temperature', 'humidity', 'wind_speed', 'pressure')
    WINDOW earlier AS (PARTITION BY city_id, measure ORDER BY ts),
        later AS (PARTITION BY city_id, measure ORDER BY ts DESC)
), filled AS (
    SELECT *, coalesce(possible, if(epoch(through) - epoch(since) <= 3 * 3600, before, NULL)) AS value FROM gaps
)
SELECT city_id, ts, max(value) FILTER (measure = 'temperature') AS temperature,
       max(value) FILTER (measure = 'humidity') AS humidity, max(value) FILTER (measure = 'wind_speed') AS wind_speed,
       max(value) FILTER (measure = 'pressure') AS pressure, (count(value) - count(possible))::INTEGER AS filled_cells
FROM filled GROUP BY ALL
