SELECT order_id, line_no, retract_ts FROM latest_cancellation
