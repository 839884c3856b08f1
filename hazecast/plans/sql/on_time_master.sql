SELECT city_id, ts, arg_max(COLUMNS(* EXCLUDE (city_id, ts, row_id, ingested_at, version)), version) AS '\0'
FROM {hour_versions} ANTI JOIN (SELECT row_id FROM {timed_batch_rows} WHERE is_late) USING (row_id) GROUP BY city_id, ts
