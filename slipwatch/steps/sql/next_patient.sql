SELECT order_id, patient_id, next_patient_id FROM run_successors WHERE run = 'whole'
