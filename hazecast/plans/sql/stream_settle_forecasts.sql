-- A forecast without a reading waits until the readings are two days past its hour.
SELECT * FROM {forecast_vs_actual}
WHERE actual IS NOT NULL OR forecast_time + INTERVAL 48 HOUR <= (SELECT max(ts) FROM {usable_hours})
