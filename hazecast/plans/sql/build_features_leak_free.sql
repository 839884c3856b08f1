WITH features AS (
    SELECT * EXCLUDE (variant, pm10, co, no2, o3) FROM {row_features} WHERE variant = 'leak_free'
), incomplete AS (
    FROM features UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city_id, ts))))
    QUALIFY value IS NULL AND (name = 'target' OR name LIKE 'pm25%'
        OR count(value) OVER (PARTITION BY city_id, name) > 0)
)
SELECT city_id, ts, pm25, target,
       CASE WHEN target IS NULL OR target < 0 THEN 'Unknown' WHEN target <= 12 THEN 'Good'
           WHEN target <= 35.4 THEN 'Moderate'
            WHEN target <= 55.4 THEN 'Unhealthy for Sensitive Groups' WHEN target <= 150.4 THEN 'Unhealthy'
            WHEN target <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS target_category,
       * EXCLUDE (city_id, ts, pm25, target)
FROM features ANTI JOIN incomplete USING (city_id, ts)
