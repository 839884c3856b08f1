-- The forecast of each city's champion and challenger at every time in $features.
WITH cells AS (
    SELECT DISTINCT city_id, prediction_time, name, value
    FROM $features UNPIVOT (value FOR name IN (
        COLUMNS('^(owm_|pm25_|sin_|cos_|humidity)'), temperature, wind_speed, pressure, hour_of_day, day_of_week, month,
        is_weekend))
), totals AS (
    SELECT t.city_id, t.prediction_time, alias, version AS model_version,
           round(base_score + coalesce(sum(CASE WHEN value IS NULL THEN tree.missing
                                                WHEN value <= tree.threshold THEN tree.low ELSE tree.high END), 0),
                                                    2) AS pm25
    FROM (SELECT DISTINCT city_id, prediction_time FROM $features) t
    JOIN (SELECT * EXCLUDE (trees), unnest(list_append(trees, NULL)) AS tree FROM {alias_holders}) USING (city_id)
    LEFT JOIN cells ON cells.city_id = t.city_id AND cells.prediction_time = t.prediction_time AND name = tree.feature
    GROUP BY t.city_id, t.prediction_time, alias, version, base_score
)
SELECT city_id, prediction_time, alias, pm25 AS pm25_predicted, if(pm25 < 0, 'Unknown', category) AS aqi_category,
       model_version
FROM totals JOIN {categories} ON aqi_numeric =
    CASE WHEN pm25 IS NULL THEN -1 WHEN pm25 BETWEEN 0 AND 12 THEN 0 WHEN pm25 BETWEEN 12.1 AND 35.4 THEN 1
         WHEN pm25 BETWEEN 35.5 AND 55.4 THEN 2 WHEN pm25 BETWEEN 55.5 AND 150.4 THEN 3
         WHEN pm25 BETWEEN 150.5 AND 250.4 THEN 4 ELSE 5 END
