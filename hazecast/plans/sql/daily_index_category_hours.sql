SELECT city_id, ts::DATE AS utc_date, category AS aqi_category, count(*) AS hour_count, min(ts) AS first_ts,
       max(pm25) AS peak_pm25
FROM {ingest_daily_index}
JOIN {categories} ON aqi_numeric = len(list_filter([12, 35.4, 55.4, 150.4, 250.4], lambda top: pm25 > top::DOUBLE))
GROUP BY ALL
