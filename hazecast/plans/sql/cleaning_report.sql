SELECT city_id, measure, count(*) AS rows_in, count(*) - count(cleaned.stage) AS rows_dropped,
       rows_dropped / rows_in AS drop_share, count(stored.value) - count(possible) AS blanked,
       count(cleaned.value) FILTER (possible IS NULL) AS filled,
           count(cleaned.stage) - count(cleaned.value) AS nulls_left
FROM (FROM {stage_cells} WHERE stage = 'raw') stored
JOIN {possible_cells} USING (city_id, ts, measure)
LEFT JOIN (FROM {stage_cells} WHERE stage = 'clean') cleaned USING (city_id, ts, measure)
WHERE measure NOT LIKE 'owm%' GROUP BY city_id, measure
