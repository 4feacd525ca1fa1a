SELECT * EXCLUDE (is_bad) FROM screened_rows WHERE NOT is_bad
