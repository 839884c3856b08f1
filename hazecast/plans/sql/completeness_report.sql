WITH states AS (
    SELECT *, CASE count(value) OVER series WHEN 0 THEN 'empty' WHEN count(*) OVER series THEN 'full'
                   ELSE 'partial' END AS state
    FROM {stage_cells} WHERE stage = 'clean' AND measure != 'pm25'
    WINDOW series AS (PARTITION BY city_id, measure)
), holes AS (
    SELECT *, count(*) FILTER (state = 'partial' AND value IS NULL) OVER (PARTITION BY city_id, ts) AS holes FROM states
)
SELECT city_id, measure, count(*) AS row_count, count(*) - count(value) AS null_count, state,
       count(*) FILTER (holes = 0) AS complete_rows,
       count(*) FILTER (holes = 1 AND state = 'partial' AND value IS NULL) AS sole_cause_rows
FROM holes GROUP BY ALL
