SELECT DISTINCT order_id, order_kind, order_dept_name, reorder_dept_name, dept_match_yn
FROM build_event_table
