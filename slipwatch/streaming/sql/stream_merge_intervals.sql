SELECT user_id, seq, start_ts, stop_ts, event_count FROM look_back_intervals WHERE look_back = 30
