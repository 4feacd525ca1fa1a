SELECT * FROM order_log WHERE order_ts >= DATE '2021-01-01' AND order_ts < DATE '2023-01-01'
