SELECT order_id, dispensable_id, proc_id, creator_id, service, user_role FROM screened_orders
