WITH numbered AS (
    SELECT city_id, ts, pm25, hour(ts) AS hour_of_day,
           row_number() OVER (PARTITION BY city_id ORDER BY ts) - 1
               - floor(0.8 * count(*) OVER (PARTITION BY city_id))::BIGINT AS place
    FROM {usable_hours}
)
SELECT t.city_id, t.ts, (t.place // 24 + 1)::INTEGER AS chunk, (t.place % 24 + 1)::INTEGER AS step, t.pm25 AS actual,
       list_median(max_by(c.pm25, c.place, 7)) AS predicted
FROM (FROM numbered WHERE place >= 0) t
LEFT JOIN numbered c ON c.city_id = t.city_id AND c.hour_of_day = t.hour_of_day AND c.place < t.place // 24 * 24
GROUP BY ALL
