SELECT DISTINCT * FROM order_log
