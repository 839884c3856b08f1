WITH listed AS (
    SELECT city_id, pulled_at, response_id, wind_unit, unnest(hourly.time) AS text,
           generate_subscripts(hourly.time, 1) AS place,
           unnest(hourly.temperature_2m) AS temperature, unnest(hourly.relative_humidity_2m) AS humidity,
           unnest(hourly.wind_speed_10m) AS wind, unnest(hourly.surface_pressure) AS pressure
    FROM weather_responses
)
SELECT city_id, try_strptime(text, '%Y-%m-%dT%H:%M')::TIMESTAMPTZ AS ts,
       if(isnan(temperature), NULL, temperature) AS temperature, if(isnan(humidity), NULL, humidity) AS humidity,
       if(isnan(wind), NULL, wind) / if(wind_unit = 'km/h', 3.6, 1) AS wind_speed,
       if(isnan(pressure), NULL, pressure) AS pressure
FROM listed
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d') AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, ts ORDER BY pulled_at DESC, response_id DESC, place DESC) = 1
