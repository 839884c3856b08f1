SELECT * FROM {sensor_records}
WHERE ts IS NOT NULL AND value IS NOT NULL AND pollutant IN ('pm25', 'pm10', 'co', 'no2', 'o3')
