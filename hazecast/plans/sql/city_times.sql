SELECT city_id, name AS city, TIMESTAMPTZ '2025-02-23 00:00:00+00' AS prediction_time FROM cities
