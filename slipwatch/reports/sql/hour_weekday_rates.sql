SELECT day_of_week, hour(order_ts)::INT AS order_hour, count(*) AS order_count,
       count(*) FILTER (is_event) AS event_count, 1e5 * event_count / order_count AS rate
FROM judged_orders LEFT JOIN calendar_days ON calendar_date = order_ts::DATE
GROUP BY day_of_week, order_hour
