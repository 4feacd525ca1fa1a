SELECT order_id, line_no, edit_ts AS retract_ts, count(*) OVER (PARTITION BY order_id) AS cancel_lines
FROM (SELECT DISTINCT * FROM order_edits WHERE action_code = 4)
QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)
