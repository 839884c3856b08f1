-- The merged rows of the weekly runs of three Sundays.
SELECT run_date, city_id, ts,
       coalesce(max(pm25) FILTER (source = 'sensor'), max(pm25) FILTER (source = 'daily')) AS pm25,
       max(COLUMNS(* EXCLUDE (run_date, city_id, ts, source, pm25))) AS '\0'
FROM (SELECT *, unnest([DATE '2025-03-16', DATE '2025-03-23', DATE '2025-03-30']) AS run_date FROM {feed_hours})
WHERE CASE source WHEN 'daily' THEN true
                  WHEN 'weather' THEN ts::DATE BETWEEN run_date - 12 AND run_date - 5
                  ELSE ts BETWEEN (run_date - 7)::TIMESTAMPTZ AND run_date::TIMESTAMPTZ END
GROUP BY run_date, city_id, ts
