SELECT order_id, if(boundaries <= 10, boundaries, NULL) AS retract_period
FROM (SELECT order_id, date_diff('minute', order_ts, retract_ts) AS boundaries FROM eligible_orders)
