SELECT * EXCLUDE (run, fits) FROM run_checked_rows WHERE run = 'whole' AND fits
