SELECT city_id, ts, measure, value, if(value < if(measure = 'pressure', 850, 0), 'low', 'high') AS side,
       row_number() OVER (PARTITION BY city_id, measure ORDER BY ts) AS occurrence, occurrence <= 5 AS in_sample
FROM {stage_cells} JOIN {possible_cells} USING (city_id, ts, measure)
WHERE stage = 'raw' AND value IS NOT NULL AND possible IS NULL
