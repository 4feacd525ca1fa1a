SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT reorder_id) AS distinct_reorders
FROM detect_retract_reorder
