-- The hourly rows of all four feeds, stacked.
SELECT 'sensor' AS source, * FROM {ingest_sensor_hourly}
UNION ALL BY NAME SELECT 'daily' AS source, * FROM {ingest_daily_index}
UNION ALL BY NAME SELECT 'grid' AS source, * FROM {ingest_grid_hourly}
UNION ALL BY NAME SELECT 'weather' AS source, * FROM {ingest_weather_hourly}
