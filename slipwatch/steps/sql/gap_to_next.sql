SELECT order_id, user_id, hours_until_next FROM classify_boundaries
