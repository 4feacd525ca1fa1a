SELECT * FROM event_detail WHERE order_kind = 'Procedure Order'
