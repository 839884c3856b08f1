SELECT stage, city_id, measure, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) - count(value) AS null_count, null_count / row_count AS null_share,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM {stage_cells} GROUP BY stage, city_id, measure
