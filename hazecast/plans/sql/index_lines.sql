-- The data lines of the readable daily index files, converted where possible.
WITH cells AS (
    SELECT file_id, city_id, line[date_at] AS date_cell, line[index_at] AS index_cell,
           if(regexp_full_match(index_cell, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(index_cell AS DOUBLE), NULL) AS aqi
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line FROM {index_files} WHERE status = 'ok')
    WHERE line != ['']
), bands (aqi_low, aqi_high, low, high) AS (
    VALUES (0, 50, 0.0, 12.0), (51, 100, 12.1, 35.4), (101, 150, 35.5, 55.4), (151, 200, 55.5, 150.4),
           (201, 300, 150.5, 250.4), (301, 500, 250.5, 500.0)
)
SELECT file_id, city_id, index_cell,
       if(regexp_full_match(date_cell, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}'),
          try_strptime(date_cell, ['%Y-%m-%d', '%m/%d/%Y']), NULL)::DATE AS utc_date,
       round(low + (aqi - aqi_low) * (high - low) / (aqi_high - aqi_low), 2) AS pm25
FROM cells LEFT JOIN bands ON aqi BETWEEN aqi_low AND aqi_high
