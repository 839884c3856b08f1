SELECT city_id, sensor_id, pollutant, ts, last(r.value ORDER BY r.pulled_at, r.value) AS value,
       max(r.pulled_at) AS pulled_at, count(*) AS deliveries, count(DISTINCT r.value) > 1 AS corrected
FROM {usable_readings} r GROUP BY city_id, sensor_id, pollutant, ts
