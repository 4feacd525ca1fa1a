SELECT user_id, seq, start_ts, stop_ts FROM merge_intervals
