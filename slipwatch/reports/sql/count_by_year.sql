SELECT *, (SELECT count(*) FROM load_event_table WHERE year(order_ts) = order_year) AS stored_rows
FROM (SELECT year(order_ts)::INT AS order_year, count(*) AS event_count
      FROM detect_retract_reorder GROUP BY ALL)
