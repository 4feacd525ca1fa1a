SELECT * EXCLUDE (run) FROM run_details WHERE run = 'whole'
