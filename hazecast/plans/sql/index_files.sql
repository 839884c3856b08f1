-- Each daily index file as lines of trimmed cells, with the places of its two columns.
SELECT file_id, city_id,
       [[regexp_replace(cell, '^\s+|\s+$', '', 'g') FOR cell IN string_split(line, ',')]
        FOR line IN string_split(content, chr(10))] AS lines,
       list_position([lower(cell) FOR cell IN string_split_regex(regexp_replace(
           split_part(content, chr(10), 1), '^\s+|\s+$', '', 'g'), '\s*,\s*')], 'date') AS date_at,
       list_position([lower(cell) FOR cell IN string_split_regex(regexp_replace(
           split_part(content, chr(10), 1), '^\s+|\s+$', '', 'g'), '\s*,\s*')], 'pm25') AS index_at,
       CASE WHEN content IS NULL OR regexp_full_match(content, '\s*') THEN 'empty'
            WHEN date_at IS NULL THEN 'no_date_column' WHEN index_at IS NULL THEN 'no_pm25_column'
            ELSE 'ok' END AS status
FROM daily_index_files
