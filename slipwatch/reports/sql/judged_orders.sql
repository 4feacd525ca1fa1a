SELECT *, order_id IN (SELECT order_id FROM detect_retract_reorder) AS is_event
FROM admissible_orders WHERE in_period
