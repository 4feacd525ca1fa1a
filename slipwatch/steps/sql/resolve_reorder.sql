SELECT order_id, patient_id, reorder_id, reorder_patient_id, reorder_ts, reorder_period FROM event_patients
