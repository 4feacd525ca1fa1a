SELECT * FROM order_log
WHERE order_id IN (SELECT order_id FROM screened_orders WHERE has_user AND is_standard AND is_specific)
