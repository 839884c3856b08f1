WITH writes AS (
    SELECT run_date, pm25, lag(pm25) OVER hour AS pm25_before, row_number() OVER hour > 1 AS replaces
    FROM (SELECT DATE '1970-01-01' AS run_date, city_id, ts, pm25 FROM {stored_hours}
          UNION ALL SELECT run_date, city_id, ts, pm25 FROM {weekly_rows})
    WINDOW hour AS (PARTITION BY city_id, ts ORDER BY run_date)
)
SELECT run_date, count(*) AS rows_ingested, count(*) FILTER (NOT replaces) AS rows_added,
       count(*) FILTER (replaces) AS rows_replaced,
       (sum(count(*) FILTER (NOT replaces)) OVER (ORDER BY run_date))::BIGINT AS master_rows,
       (sum(count(pm25) - count(pm25_before)) OVER (ORDER BY run_date))::BIGINT AS pm25_rows,
       count(pm25_before) FILTER (pm25 IS NULL) AS pm25_erased
FROM writes GROUP BY run_date QUALIFY run_date > DATE '1970-01-01'
