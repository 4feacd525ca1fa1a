SELECT * EXCLUDE (run), DATE '2022-06-01' AS period_start, DATE '2022-06-30' AS period_end,
       TIMESTAMP '2022-07-15 06:00:00' AS detected_at
FROM run_matches WHERE run = 'scheduled'
