-- Serving's features for each row of $points (city_id, prediction_time), from the hours in $history.
WITH times AS (SELECT DISTINCT city_id, prediction_time FROM $points), near AS (
    SELECT t.*, h.ts, h.pm25, (epoch_us(prediction_time) - epoch_us(h.ts)) / 1e6 AS age
    FROM times t
    LEFT JOIN (SELECT *, ts::DATE + unnest([0, 1, 2, 3, 4]) AS reaches FROM $history WHERE pm25 IS NOT NULL) h
      ON h.city_id = t.city_id AND reaches = prediction_time::DATE AND h.ts < prediction_time
), recent AS (
    SELECT city_id, prediction_time,
           arg_min(pm25, (abs(age - 3600), ts)) FILTER (abs(age - 3600) <= 1800) AS pm25_lag_1h,
           arg_min(pm25, (abs(age - 10800), ts)) FILTER (abs(age - 10800) <= 1800) AS pm25_lag_3h,
           arg_min(pm25, (abs(age - 21600), ts)) FILTER (abs(age - 21600) <= 1800) AS pm25_lag_6h,
           arg_min(pm25, (abs(age - 43200), ts)) FILTER (abs(age - 43200) <= 1800) AS pm25_lag_12h,
           arg_min(pm25, (abs(age - 86400), ts)) FILTER (abs(age - 86400) <= 1800) AS pm25_lag_24h,
           arg_min(pm25, (abs(age - 172800), ts)) FILTER (abs(age - 172800) <= 1800) AS pm25_lag_48h,
           arg_min(pm25, (abs(age - 259200), ts)) FILTER (abs(age - 259200) <= 1800) AS pm25_lag_72h,
           avg(pm25) FILTER (age <= 6 * 3600) AS pm25_roll_6h_mean,
           if(count(pm25) FILTER (age <= 6 * 3600) = 1, 0,
               stddev_samp(pm25) FILTER (age <= 6 * 3600)) AS pm25_roll_6h_std,
           max(pm25) FILTER (age <= 6 * 3600) AS pm25_roll_6h_max,
           avg(pm25) FILTER (age <= 12 * 3600) AS pm25_roll_12h_mean,
           if(count(pm25) FILTER (age <= 12 * 3600) = 1, 0,
               stddev_samp(pm25) FILTER (age <= 12 * 3600)) AS pm25_roll_12h_std,
           max(pm25) FILTER (age <= 12 * 3600) AS pm25_roll_12h_max,
           avg(pm25) FILTER (age <= 24 * 3600) AS pm25_roll_24h_mean,
           if(count(pm25) FILTER (age <= 24 * 3600) = 1, 0,
               stddev_samp(pm25) FILTER (age <= 24 * 3600)) AS pm25_roll_24h_std,
           max(pm25) FILTER (age <= 24 * 3600) AS pm25_roll_24h_max
    FROM near GROUP BY city_id, prediction_time
), grid AS (
    SELECT city_id, ts AS grid_ts, owm_pm25, owm_pm10, owm_co, owm_no2, owm_o3 FROM $history
    WHERE coalesce(owm_pm25, owm_pm10, owm_co, owm_no2, owm_o3) IS NOT NULL
), weather AS (
    SELECT city_id, ts AS weather_ts, temperature, humidity, wind_speed, pressure FROM $history
    WHERE coalesce(temperature, humidity, wind_speed, pressure) IS NOT NULL
)
SELECT p.*, grid.* EXCLUDE (city_id), weather.* EXCLUDE (city_id), recent.* EXCLUDE (city_id, prediction_time),
       hour(p.prediction_time)::INTEGER AS hour_of_day, (isodow(p.prediction_time) - 1)::INTEGER AS day_of_week,
       month(p.prediction_time)::INTEGER AS month, (day_of_week >= 5)::INTEGER AS is_weekend,
       sin(2 * pi() * hour_of_day / 24) AS sin_hour, cos(2 * pi() * hour_of_day / 24) AS cos_hour,
       sin(2 * pi() * (month - 1) / 12) AS sin_month, cos(2 * pi() * (month - 1) / 12) AS cos_month,
       humidity * temperature AS humidity_x_temp
FROM $points p
JOIN recent USING (city_id, prediction_time)
ASOF LEFT JOIN grid ON grid.city_id = p.city_id AND grid_ts <= p.prediction_time
ASOF LEFT JOIN weather ON weather.city_id = p.city_id AND weather_ts <= p.prediction_time
