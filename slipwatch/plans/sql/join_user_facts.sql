SELECT order_id, order_kind, user_id, record_type, user_name, class_id, template_id, segment
FROM event_detail LEFT JOIN user_accounts USING (user_id)
