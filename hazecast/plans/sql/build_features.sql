WITH shifted AS (
    SELECT * EXCLUDE (variant, target), pm25 - owm_pm25 AS pm25_owm_delta FROM {row_features} WHERE variant = 'shifted'
), incomplete AS (
    FROM shifted UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city_id, ts))))
    QUALIFY value IS NULL AND count(value) OVER (PARTITION BY city_id, name) > 0
)
SELECT shifted.*, category AS aqi_category, aqi_numeric
FROM shifted ANTI JOIN incomplete USING (city_id, ts)
JOIN {categories} ON aqi_numeric =
    CASE WHEN pm25 IS NULL THEN -1 WHEN pm25 BETWEEN 0 AND 12 THEN 0 WHEN pm25 BETWEEN 12.1 AND 35.4 THEN 1
         WHEN pm25 BETWEEN 35.5 AND 55.4 THEN 2 WHEN pm25 BETWEEN 55.5 AND 150.4 THEN 3
         WHEN pm25 BETWEEN 150.5 AND 250.4 THEN 4 ELSE 5 END
