SELECT month(order_ts)::INT AS order_month, count(*) AS event_count
FROM detect_retract_reorder GROUP BY ALL
