SELECT days.city_id, utc_date, count(ts)::INTEGER AS valid_hours, 24 - valid_hours AS missing_hours,
       missing_hours / 24 AS missing_share, missing_hours >= 5 AS alert
FROM (SELECT city_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS utc_date
      FROM hourly_master GROUP BY city_id) days
LEFT JOIN {usable_hours} u ON u.city_id = days.city_id AND ts::DATE = utc_date
GROUP BY 1, 2
