WITH listed AS (
    SELECT * FROM {stations_within_radius} QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY station_id) <= 50
), pulled AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY station_id) AS station_rank
    FROM listed WHERE sensor_count > 0 QUALIFY station_rank <= 10
)
SELECT DISTINCT city_id, station_id, sensor.id AS sensor_id, lower(sensor.parameter.name) AS pollutant,
       station_rank::INTEGER AS station_rank
FROM pulled JOIN (SELECT station_id, unnest(sensors) AS sensor FROM stations) USING (station_id)
WHERE sensor_id IS NOT NULL AND pollutant IN ('pm25', 'pm10', 'co', 'no2', 'o3')
