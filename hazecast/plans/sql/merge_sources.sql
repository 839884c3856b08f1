SELECT * EXCLUDE (daily) REPLACE (coalesce(pm25, daily) AS pm25),
       CASE WHEN s.pm25 IS NOT NULL THEN 'sensor' WHEN daily IS NOT NULL THEN 'daily' END AS pm25_source
FROM {ingest_sensor_hourly} s
FULL JOIN (SELECT city_id, ts, pm25 AS daily FROM {ingest_daily_index}) USING (city_id, ts)
FULL JOIN {ingest_grid_hourly} USING (city_id, ts)
FULL JOIN {ingest_weather_hourly} USING (city_id, ts)
