SELECT c.city_id, s.station_id, coalesce(s.name, 'Unknown') AS station_name,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(s.latitude - c.latitude) / 2) ^ 2
           + cos(radians(c.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - c.longitude) / 2) ^ 2
       ))) AS distance_m,
       coalesce(len(s.sensors), 0)::INTEGER AS sensor_count
FROM cities c
JOIN (SELECT DISTINCT station_id, name, sensors, coordinates.latitude, coordinates.longitude FROM stations) s
  ON s.latitude BETWEEN c.latitude - 1 AND c.latitude + 1
WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 AND distance_m <= 25000
