SELECT * REPLACE (last_value(temperature IGNORE NULLS) OVER recent AS temperature,
                  last_value(humidity IGNORE NULLS) OVER recent AS humidity,
                  last_value(wind_speed IGNORE NULLS) OVER recent AS wind_speed,
                  last_value(pressure IGNORE NULLS) OVER recent AS pressure)
FROM {possible_hours} WHERE pm25 IS NOT NULL
WINDOW recent AS (PARTITION BY city_id ORDER BY ts ROWS 3 PRECEDING)
