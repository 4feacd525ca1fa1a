SELECT order_id, user_id, 'start_ts' AS bound, start_ts AS bound_ts, opens AS is_outer
FROM classify_boundaries
UNION ALL
SELECT order_id, user_id, 'stop_ts', stop_ts, closes FROM classify_boundaries
