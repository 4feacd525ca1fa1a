SELECT user_id, count(*) AS order_count, count(*) FILTER (is_event) AS event_count
FROM judged_orders GROUP BY ALL HAVING event_count > 0
