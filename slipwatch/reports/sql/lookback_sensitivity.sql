SELECT days_before, count(DISTINCT interval_id) AS interval_count,
       count(DISTINCT (access_time, process_id, access_instant))
           FILTER (access_time IS NOT NULL) AS access_rows,
       count(DISTINCT patient_id) AS patient_count
FROM unnest([1, 7, 14, 30, 60]) look_backs(days_before)
LEFT JOIN look_back_intervals i ON look_back = days_before
LEFT JOIN access_log a ON a.user_id = i.user_id AND access_time BETWEEN start_ts AND stop_ts
GROUP BY ALL
