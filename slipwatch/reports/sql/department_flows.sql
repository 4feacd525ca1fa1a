SELECT *, event_count / sum(event_count) OVER (PARTITION BY order_dept_name) AS flow_share,
       if(order_dept_name = reorder_dept_name, 'Y', 'N') AS dept_match_yn
FROM (SELECT rtrim(order_dept_name, ' ') AS order_dept_name,
             rtrim(reorder_dept_name, ' ') AS reorder_dept_name, count(DISTINCT order_id) AS event_count
      FROM load_event_table GROUP BY ALL)
