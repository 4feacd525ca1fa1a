SELECT * EXCLUDE (run) FROM run_event_rows WHERE run = 'whole'
