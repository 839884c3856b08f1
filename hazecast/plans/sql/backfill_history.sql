WITH merged AS (
    SELECT *
    FROM (FROM {ingest_sensor_hourly} WHERE ts BETWEEN '2024-12-30' AND '2025-03-30')
    FULL JOIN (FROM {ingest_grid_hourly} WHERE ts BETWEEN '2024-03-30' AND '2025-03-30') USING (city_id, ts)
    FULL JOIN (FROM {ingest_weather_hourly} WHERE ts::DATE BETWEEN '2024-03-25' AND '2025-03-25') USING (city_id, ts)
)
SELECT * FROM merged UNION ALL SELECT * FROM {stored_hours} ANTI JOIN merged USING (city_id, ts)
