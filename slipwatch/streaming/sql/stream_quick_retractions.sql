SELECT DISTINCT order_id, line_no, user_id, patient_id, order_ts, edit_ts,
       date_diff('minute', order_ts, edit_ts) AS retract_period
FROM order_log JOIN order_edits USING (order_id)
WHERE action_code = 4 AND retract_period <= 10
