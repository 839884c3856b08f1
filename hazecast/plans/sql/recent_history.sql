SELECT city_id, ts, pm25, (row_number() OVER (PARTITION BY city_id ORDER BY ts DESC))::INTEGER AS recency
FROM (FROM {stored_hours} QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ts DESC) <= 192)
WHERE pm25 IS NOT NULL QUALIFY recency <= 96
