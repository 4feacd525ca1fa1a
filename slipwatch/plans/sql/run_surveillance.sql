SELECT 'matches' AS output_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM detect_retract_reorder
UNION ALL SELECT 'review', count(*), count(DISTINCT user_id) FROM review_listing
UNION ALL SELECT 'events', count(*), count(DISTINCT user_id) FROM load_event_table
UNION ALL SELECT 'rejected_events', count(*), count(DISTINCT user_id)
          FROM run_checked_rows WHERE run = 'whole' AND NOT fits
UNION ALL SELECT 'intervals', count(*), count(DISTINCT user_id) FROM merge_intervals
UNION ALL SELECT 'access', count(*), count(DISTINCT user_id) FROM extract_access_logs
UNION ALL SELECT 'rejected_access', count(*), count(DISTINCT user_id)
          FROM screened_rows WHERE is_bad
