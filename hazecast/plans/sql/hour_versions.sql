-- Every version of every hour, numbered from the oldest.
SELECT *, row_number() OVER (PARTITION BY city_id, ts ORDER BY ingested_at NULLS FIRST, row_id) AS version
FROM (SELECT * FROM {stored_hours}
      UNION ALL BY NAME
      SELECT DISTINCT row_id, ingested_at, city_id, ts,
             if(isnan(COLUMNS(* EXCLUDE (row_id, ingested_at, city_id, ts))), NULL,
                COLUMNS(* EXCLUDE (row_id, ingested_at, city_id, ts))) AS '\0'
      FROM hourly_batches)
