SELECT order_id, proc_id, proc_next.id AS successor_id, proc_next.ts AS successor_ts,
       proc_next.patient AS successor_patient_id
FROM run_successors WHERE run = 'whole' AND action_code = 4 AND proc_id IS NOT NULL
