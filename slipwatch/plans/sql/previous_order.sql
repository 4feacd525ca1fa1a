SELECT order_id, lag(user_id) OVER by_id AS prev_user_id, lag(patient_id) OVER by_id AS prev_patient_id,
       lag(order_ts) OVER by_id AS prev_order_ts
FROM eligible_orders WINDOW by_id AS (ORDER BY order_id)
