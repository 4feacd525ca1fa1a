SELECT order_id, order_kind, fits FROM run_checked_rows WHERE run = 'whole'
