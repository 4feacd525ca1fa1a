SELECT order_id, user_id, order_ts FROM run_candidates WHERE run = 'whole'
