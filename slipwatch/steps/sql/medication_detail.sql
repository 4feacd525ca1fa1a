SELECT * FROM event_detail WHERE order_kind = 'Medication Order'
