SELECT e.order_id,
       row_number() OVER (PARTITION BY e.order_id ORDER BY c.order_ts DESC, c.order_id DESC)::INT AS control_rank,
       c.order_id AS control_id, c.order_ts AS control_ts
FROM detect_retract_reorder e
JOIN eligible_orders c ON c.user_id = e.user_id
 AND c.order_ts BETWEEN e.order_ts - INTERVAL 30 DAY AND e.order_ts - INTERVAL 1 HOUR
WHERE c.action_code IS NULL AND c.order_id NOT IN (SELECT reorder_id FROM detect_retract_reorder)
QUALIFY control_rank <= 4
