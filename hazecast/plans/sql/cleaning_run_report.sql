SELECT measure, count(*) AS rows_in, count(cleaned.stage) AS rows_out,
       count(stored.value) - count(possible) AS blanked, count(cleaned.value) FILTER (possible IS NULL) AS filled,
       count(stored.value) AS count_before, min(stored.value) AS min_before, max(stored.value) AS max_before,
       avg(stored.value) AS mean_before,
       count(cleaned.value) AS count_after, min(cleaned.value) AS min_after, max(cleaned.value) AS max_after,
       avg(cleaned.value) AS mean_after
FROM (FROM {stage_cells} WHERE stage = 'raw') stored
JOIN {possible_cells} USING (city_id, ts, measure)
LEFT JOIN (FROM {stage_cells} WHERE stage = 'clean') cleaned USING (city_id, ts, measure)
GROUP BY measure
