SELECT date_trunc('month', first_ts)::DATE AS month_start, count(*) AS session_count,
       sum(orders)::BIGINT AS order_count, count(*) FILTER (has_event) AS event_sessions,
       1e5 * event_sessions / session_count AS rate
FROM (SELECT min(order_ts) AS first_ts, count(*) AS orders, bool_or(is_event) AS has_event
      FROM judged_orders WHERE session_key IS NOT NULL GROUP BY user_id, session_key
      UNION ALL
      SELECT order_ts, 1, is_event FROM judged_orders WHERE session_key IS NULL)
GROUP BY month_start
