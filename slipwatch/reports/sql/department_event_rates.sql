SELECT dept_id, dept_name, count(*) AS order_count, count(*) FILTER (is_event) AS event_count,
       1e5 * event_count / order_count AS rate, sum(role_share) AS expected_events,
       event_count / nullif(expected_events, 0) AS event_ratio
FROM (SELECT *, avg(is_event::INT) OVER (PARTITION BY rtrim(user_role, ' ')) AS role_share
      FROM judged_orders)
LEFT JOIN departments USING (dept_id)
GROUP BY dept_id, dept_name
