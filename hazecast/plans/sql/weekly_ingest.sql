WITH merged AS (SELECT * EXCLUDE (run_date) FROM {weekly_rows} WHERE run_date = DATE '2025-03-30')
SELECT * FROM merged UNION ALL SELECT * FROM {stored_hours} ANTI JOIN merged USING (city_id, ts)
