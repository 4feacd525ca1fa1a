-- The worklist after a pull, without its error texts.
SELECT i.*, if(bool_or(is_bad), 2, 1) AS status, if(bool_or(is_bad), 0, count(is_bad)) AS rows_loaded
FROM merge_intervals i
LEFT JOIN screened_rows r ON r.user_id = i.user_id AND access_time BETWEEN start_ts AND stop_ts
GROUP BY ALL
