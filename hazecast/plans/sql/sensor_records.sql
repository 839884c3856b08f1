-- Raw sensor records, flattened.
SELECT city_id, station_id, sensor_id, pulled_at, page,
       CASE WHEN regexp_full_match(period.datetime_from.utc,
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(period.datetime_from.utc AS TIMESTAMPTZ) END AS ts,
       lower(coalesce(nullif(param_name, ''), nullif(parameter.name, ''), 'unknown')) AS pollutant,
       if(isnan(value), NULL, value) AS value
FROM sensor_readings
