-- The stored hours with physically impossible values as null.
SELECT * REPLACE (
    if(pm25 BETWEEN 0 AND 1000, pm25, NULL) AS pm25, if(pm10 BETWEEN 0 AND 2000, pm10, NULL) AS pm10,
    if(co BETWEEN 0 AND 50000, co, NULL) AS co, if(no2 BETWEEN 0 AND 2000, no2, NULL) AS no2,
    if(o3 BETWEEN 0 AND 1000, o3, NULL) AS o3, if(temperature BETWEEN -20 AND 60, temperature, NULL) AS temperature,
    if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
    if(wind_speed BETWEEN 0 AND 100, wind_speed, NULL) AS wind_speed,
    if(pressure BETWEEN 850 AND 1100, pressure, NULL) AS pressure)
FROM {stored_hours}
