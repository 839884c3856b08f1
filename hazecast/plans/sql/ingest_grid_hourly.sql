WITH newest AS (
    SELECT city_id, date_trunc('hour', to_timestamp(entry.dt)) AS ts, entry.components AS c
    FROM (SELECT *, unnest(entries) AS entry FROM (SELECT DISTINCT * FROM grid_responses))
    WHERE entry.dt IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY city_id, ts ORDER BY pulled_at DESC, response_id DESC) = 1
)
SELECT city_id, ts,
       avg(c.pm2_5) FILTER (NOT isnan(c.pm2_5)) AS owm_pm25,
       avg(c.pm10) FILTER (NOT isnan(c.pm10)) AS owm_pm10,
       avg(c.co) FILTER (NOT isnan(c.co)) AS owm_co,
       avg(c.no2) FILTER (NOT isnan(c.no2)) AS owm_no2,
       avg(c.o3) FILTER (NOT isnan(c.o3)) AS owm_o3
FROM newest GROUP BY ALL
