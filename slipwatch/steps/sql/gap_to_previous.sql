SELECT order_id, user_id, hours_since_previous FROM classify_boundaries
