SELECT * FROM order_log WHERE patient_id IN (SELECT patient_id FROM valid_patients)
