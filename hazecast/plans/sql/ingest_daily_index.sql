SELECT city_id, (utc_date + to_hours(hour))::TIMESTAMPTZ AS ts,
       round(pm25 * weights[hour + 1] * 24 / list_sum(weights), 3) AS pm25
FROM (SELECT *, unnest(range(24)) AS hour,
             [0.75, 0.70, 0.68, 0.70, 0.78, 0.92, 1.05, 1.20, 1.35, 1.25, 1.05, 0.92,
              0.85, 0.82, 0.85, 0.92, 1.02, 1.15, 1.28, 1.32, 1.20, 1.05, 0.90, 0.78] AS weights
      FROM {daily_index_concentration})
