SELECT order_id, creator_id FROM screened_orders WHERE is_by_person
