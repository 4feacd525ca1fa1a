SELECT order_id, user_id, reorder_ts - INTERVAL 30 DAY AS window_start,
       reorder_ts + INTERVAL 12 HOUR AS window_stop
FROM detect_retract_reorder
