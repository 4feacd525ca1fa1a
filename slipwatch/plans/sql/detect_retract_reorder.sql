SELECT * EXCLUDE (run) FROM run_matches WHERE run = 'whole'
