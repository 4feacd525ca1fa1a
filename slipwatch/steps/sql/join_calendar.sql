SELECT order_id, order_kind, week_begin, week_begin_str, day_of_week
FROM event_detail LEFT JOIN calendar_days ON calendar_date = order_ts::DATE
