SELECT order_id, date_diff('minute', order_ts, retract_ts) AS minutes,
       date_diff('microsecond', order_ts, retract_ts) / 1e6 AS elapsed_seconds
FROM eligible_orders WHERE retract_ts IS NOT NULL
