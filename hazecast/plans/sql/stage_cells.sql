-- Every cell of the history before and after cleaning.
FROM (SELECT 'raw' AS stage, * FROM {stored_hours} UNION ALL SELECT 'clean', * FROM {clean_master})
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (stage, city_id, ts))))
