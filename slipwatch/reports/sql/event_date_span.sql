SELECT min(order_ts)::DATE AS first_date, max(order_ts)::DATE AS last_date FROM load_event_table
