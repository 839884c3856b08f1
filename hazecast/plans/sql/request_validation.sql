WITH parts AS (
    SELECT *, regexp_extract(timestamp_text,
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?$',
        ['day', 'minute', 'second', 'zone']) AS part
    FROM forecast_requests
), stated AS (
    SELECT *, try_cast(part.day || ' ' || part.minute || coalesce(nullif(part.second, ''), ':00') || part.zone
                       AS TIMESTAMPTZ) AS stated
    FROM parts
)
SELECT request_id, city_id,
       CASE WHEN timestamp_text IS NULL THEN 'ok' WHEN stated IS NULL THEN 'malformed'
           WHEN part.zone = '' THEN 'no_zone'
            WHEN stated > received_at + INTERVAL 7 DAY THEN 'too_far_ahead' WHEN stated < '2020-12-01' THEN 'too_old'
            ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(stated, date_trunc('hour', received_at)), NULL) AS prediction_time,
       prediction_time + INTERVAL 24 HOUR AS forecast_time
FROM stated
