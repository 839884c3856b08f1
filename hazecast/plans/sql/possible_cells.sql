FROM {possible_hours} UNPIVOT INCLUDE NULLS (possible FOR measure IN (COLUMNS(* EXCLUDE (city_id, ts))))
