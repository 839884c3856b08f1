SELECT city_id, ts, arg_max(COLUMNS(* EXCLUDE (city_id, ts, row_id, ingested_at, version)), version) AS '\0'
FROM {hour_versions} GROUP BY city_id, ts
