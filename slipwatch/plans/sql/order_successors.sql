SELECT order_id, user_id, next_patient_id,
       med_next.id AS med_next_id, med_next.ts AS med_next_ts, med_next.patient AS med_next_patient_id,
       proc_next.id AS proc_next_id, proc_next.ts AS proc_next_ts,
       proc_next.patient AS proc_next_patient_id
FROM run_successors WHERE run = 'whole'
