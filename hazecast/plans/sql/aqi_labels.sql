WITH numbered AS (
    SELECT city_id, ts, pm25,
           CASE WHEN pm25 IS NULL THEN -1 WHEN pm25 BETWEEN 0 AND 12 THEN 0 WHEN pm25 BETWEEN 12.1 AND 35.4 THEN 1
                WHEN pm25 BETWEEN 35.5 AND 55.4 THEN 2 WHEN pm25 BETWEEN 55.5 AND 150.4 THEN 3
                WHEN pm25 BETWEEN 150.5 AND 250.4 THEN 4 ELSE 5 END AS aqi_numeric
    FROM {stored_hours}
)
SELECT city_id, ts, pm25, category AS aqi_category, aqi_numeric, if(pm25 < 0, 'Unknown', category) AS serving_category,
       CASE WHEN pm25 IS NULL OR pm25 < 0 THEN 'Unknown' WHEN pm25 <= 12 THEN 'Good' WHEN pm25 <= 35.4 THEN 'Moderate'
            WHEN pm25 <= 55.4 THEN 'Unhealthy for Sensitive Groups' WHEN pm25 <= 150.4 THEN 'Unhealthy'
            WHEN pm25 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS banded_category
FROM numbered JOIN {categories} USING (aqi_numeric)
