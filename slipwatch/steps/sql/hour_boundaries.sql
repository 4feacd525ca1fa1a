SELECT order_id, date_diff('hour', order_ts, retract_ts) AS hours,
       date_diff('microsecond', order_ts, retract_ts) / 1e6 AS elapsed_seconds
FROM eligible_orders WHERE retract_ts IS NOT NULL
