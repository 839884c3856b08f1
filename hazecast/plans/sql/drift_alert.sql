WITH days AS (
    SELECT DISTINCT ON (city_id, utc_date) city_id, forecast_time::DATE AS utc_date, count(*) OVER week AS pair_count,
           sqrt(avg(error ^ 2) OVER week) AS rmse_7d
    FROM {forecast_vs_actual} WHERE status = 'matched'
    WINDOW week AS (PARTITION BY city_id ORDER BY forecast_time::DATE RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT days.*, champion_rmse AS baseline_rmse, rmse_7d / nullif(champion_rmse, 0) - 1 AS degradation,
       coalesce(degradation > 0.15, false) AS alert
FROM days LEFT JOIN {promote_champion} USING (city_id)
