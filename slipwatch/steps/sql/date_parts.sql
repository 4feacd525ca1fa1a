SELECT order_id, order_ts::DATE AS order_date, year(order_ts)::INT AS order_year,
       month(order_ts)::INT AS order_month
FROM logged_orders
