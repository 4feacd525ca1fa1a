SELECT DISTINCT order_id, order_kind, order_dept_name, order_dept_specialty, order_pos_type,
       reorder_dept_name, reorder_dept_specialty, reorder_pos_type
FROM build_event_table
