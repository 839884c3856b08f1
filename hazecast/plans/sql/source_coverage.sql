SELECT city_id, source, count(ts) AS hour_count,
       count(ts) - count(coalesce(*COLUMNS(* EXCLUDE (city_id, source, ts)))) AS empty_hours,
       min(ts) AS first_ts, max(ts) AS last_ts, count(ts) > 0 AS available
FROM (SELECT city_id, unnest(['sensor', 'daily', 'grid', 'weather']) AS source FROM cities)
LEFT JOIN {feed_hours} USING (city_id, source)
GROUP BY city_id, source
