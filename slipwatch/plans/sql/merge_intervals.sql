SELECT interval_id, user_id, seq, start_ts, stop_ts FROM look_back_intervals WHERE look_back = 30
