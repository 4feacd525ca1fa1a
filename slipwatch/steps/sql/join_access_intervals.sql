SELECT * FROM access_log a
SEMI JOIN merge_intervals i ON i.user_id = a.user_id AND access_time BETWEEN start_ts AND stop_ts
