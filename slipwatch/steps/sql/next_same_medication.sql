SELECT order_id, dispensable_id, med_next.id AS successor_id, med_next.ts AS successor_ts,
       med_next.patient AS successor_patient_id
FROM run_successors WHERE run = 'whole' AND action_code = 4 AND dispensable_id IS NOT NULL
