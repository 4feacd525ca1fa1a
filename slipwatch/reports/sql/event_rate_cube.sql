SELECT grouping(order_year, user_role, service)::INT AS total_level, order_year, user_role, service,
       count(*) AS order_count, count(*) FILTER (is_event) AS event_count,
       1e5 * event_count / order_count AS rate
FROM (SELECT year(order_ts)::INT AS order_year, rtrim(user_role, ' ') AS user_role,
             rtrim(service, ' ') AS service, is_event
      FROM judged_orders)
GROUP BY CUBE (order_year, user_role, service) HAVING order_count > 0
