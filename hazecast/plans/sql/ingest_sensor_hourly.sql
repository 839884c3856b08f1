PIVOT (SELECT city_id, date_trunc('hour', ts) AS ts, pollutant, value FROM {usable_readings})
ON pollutant IN ('pm25', 'pm10', 'co', 'no2', 'o3') USING avg(value)
