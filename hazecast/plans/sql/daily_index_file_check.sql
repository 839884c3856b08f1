WITH outcomes AS (
    SELECT file_id, CASE WHEN utc_date IS NULL THEN 1
           WHEN coalesce(index_cell, '') IN ('', 'N/A', 'n/a', '-', '--') THEN 2
                         WHEN pm25 IS NULL THEN 3 ELSE 4 END AS outcome
    FROM {index_lines}
)
SELECT file_id, city_id, status, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 1) AS bad_date, count(*) FILTER (outcome = 2) AS missing_index,
       count(*) FILTER (outcome = 3) AS unconvertible, count(*) FILTER (outcome = 4) AS usable
FROM {index_files} LEFT JOIN outcomes USING (file_id) GROUP BY ALL
