SELECT e.*, enc_type_code, enc_type, order_type, order_name, dept_name
FROM detect_retract_reorder e
JOIN label_order_type USING (order_id)
JOIN consolidate_attributes USING (order_id)
